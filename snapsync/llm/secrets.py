"""Finding secrets in whole texts with DataFrame operations only.

Three rules find assigned passwords and tokens, access keys and long hexadecimal
strings. A fourth search compares two character models for every other long
token: how likely is each character after the one before in random strings, and
how likely in ordinary identifiers? Tokens that random strings explain much
better are reported too, or those parts of them that are random, such as a key at
the end of a path. Both models are counted from labelled samples.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RANDOM_LENGTH = 20
RANDOM = rf"[A-Za-z0-9+/_=-]{{{RANDOM_LENGTH},}}"
ASSIGNED_LENGTH = 12
# Characters a token can have, in the order of the model's rows and columns.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# How much likelier a token must be as a random string, as a natural logarithm per character.
MARGIN = 0.7
# Different characters a random string of this length has at the very least; rows of one sign have fewer.
VARIETY = 8
# Parts of a token that can be random or ordinary by themselves, and the signs between them.
PART = r"[/=_-]|[^/=_-]+"
# How much likelier a token must get, as a natural logarithm, by each change between random and ordinary parts.
CHANGE = 6.0
MASK = "[SECRET]"

_SPAN = "struct<kind: string, begin: int, end: int>"


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """All matches of ``pattern`` as an array of kind, begin and end in code points.

    Splitting by the pattern gives the text between the matches, so a match begins
    after the lengths of all pieces and matches before it. The running sums double
    their reach in each step, so that a text with very many matches takes no more
    than a few passes over them. ``keep`` gets a match's number and says if it stays.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    steps = F.transform(hits, lambda hit, i: F.char_length(F.get(pieces, i)) + F.char_length(hit))
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(hits) + F.lit(1))).cast("int"))
    ends = F.aggregate(
        rounds, steps,
        lambda sums, r: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), r).cast("int")), F.lit(0))),
    )
    found = F.transform(
        F.arrays_zip(hits.alias("hit"), ends.alias("end")),
        lambda x, i: F.struct(F.lit(kind).alias("kind"), (x["end"] - F.char_length(x["hit"])).alias("begin"), x["end"].alias("end")),
    )
    if keep is not None:
        found = F.filter(found, lambda _, i: keep(i))
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(_none())


def base_spans(text: Column) -> Column:
    """What the three rules find, by begin and then in the rules' order."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    found = F.concat(
        _spans(text, ASSIGN, "assign", lambda i: F.char_length(F.get(values, i)) >= ASSIGNED_LENGTH),
        _spans(text, ACCESS, "access"),
        _spans(text, HEX, "hex"),
    )
    return _sorted(found)


def _sorted(spans: Column) -> Column:
    """By begin, then as the kinds are listed here."""
    rank = lambda kind: F.instr(F.lit("assign access hex random"), kind)
    keyed = F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), rank(s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda k: k["span"])


def written(spans: Column) -> Column:
    """Spans as ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters from labelled samples.

    ``samples`` has ``token`` and ``is_random``. The result has one entry per first
    and second character of ``ALPHABET``. Each pair counts half an occurrence more
    than it has, so a model without samples takes all characters as equally likely.
    """
    size = len(ALPHABET)
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring("token", i, 1)) - 1
    at = F.explode(F.sequence(F.lit(1), F.char_length("token") - 1)).alias("at")
    pairs = samples.where(F.char_length("token") > 1).select("is_random", "token", at)
    pairs = pairs.select("is_random", place(F.col("at")).alias("a"), place(F.col("at") + 1).alias("b")).where("a >= 0 and b >= 0")
    counts = {True: [[0.5] * size for _ in ALPHABET], False: [[0.5] * size for _ in ALPHABET]}
    for r in pairs.groupBy("is_random", "a", "b").count().collect():
        counts[r["is_random"]][r["a"]][r["b"]] += r["count"]
    chance = {k: [[x / sum(row) for x in row] for row in v] for k, v in counts.items()}
    return [math.log(x / y) for rows in zip(chance[True], chance[False]) for x, y in zip(*rows)]


def labelled_samples(docs: DataFrame, documents: int = 2000, random_tokens: int = 20_000) -> DataFrame:
    """Labelled tokens to train from.

    Ordinary identifiers are the words of up to ``documents`` texts, chosen by a
    hash of their id, outside of what the rules find; long ones with digits are left
    out, since they may be secrets. Random strings are the
    hexadecimal and base-64 forms of ``random_tokens`` digests of numbers.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    text = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), rf"{ACCESS}|{HEX}", " ")
    words = F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))
    ordinary = docs.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select(F.explode(words).alias("token"), F.lit(False).alias("is_random"))
    ordinary = ordinary.where("char_length(token) < 20 or not rlike(token, '[0-9]')")
    digest = F.sha2(F.col("id").cast("string"), 256)
    forms = F.array(digest, F.regexp_replace(F.base64(F.unhex(digest)), "=+$", ""))
    return ordinary.union(docs.sparkSession.range(random_tokens).select(F.explode(forms), F.lit(True)))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _score(token: Column, model: Column) -> Column:
    """Log-likelihood ratio of a token, summed over its pairs of characters."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
    place = lambda c: F.instr(F.lit(ALPHABET), c) - 1
    more = lambda a, c: F.when(a["last"] >= 0, F.get(model, a["last"] * len(ALPHABET) + place(c))).otherwise(0.0)
    step = lambda a, c: F.struct(place(c).alias("last"), (a["total"] + more(a, c)).alias("total"))
    return F.aggregate(F.split(token, ""), start, step)["total"]


def _is_random(token: Column, model: Column, margin: float) -> Column:
    varied = F.size(F.array_distinct(F.split(token, ""))) >= VARIETY
    return varied & (_score(token, model) > margin * (F.char_length(token) - 1))


def _labels(parts: Column, model: Column, margin: float) -> Column:
    """A letter for each part of a token, ``r`` for random and ``o`` for ordinary, that explain it best together."""
    start = F.struct(F.lit(0.0).alias("o"), F.lit("").alias("o_path"), F.lit(0.0).alias("r"), F.lit("").alias("r_path"))
    # A little less than nothing for a sign, so that random stretches do not begin or end with one.
    gain = lambda part: _score(part, model) - margin * (F.char_length(part) - 1) - 0.01
    step = lambda a, part: F.struct(
        F.greatest(a["o"], a["r"] - CHANGE).alias("o"),
        F.concat(F.when(a["r"] - CHANGE > a["o"], a["r_path"]).otherwise(a["o_path"]), F.lit("o")).alias("o_path"),
        (F.greatest(a["r"], a["o"] - CHANGE) + gain(part)).alias("r"),
        F.concat(F.when(a["o"] - CHANGE > a["r"], a["o_path"]).otherwise(a["r_path"]), F.lit("r")).alias("r_path"),
    )
    return F.aggregate(parts, start, step, lambda a: F.when(a["r"] > a["o"], a["r_path"]).otherwise(a["o_path"]))


def _random_spans(token: Column, begin: Column, model: Column, margin: float) -> Column:
    """The random stretches of a token that begins at ``begin``; all of it if it is random only as a whole."""
    span = lambda a, b: F.struct(F.lit("random").alias("kind"), (begin + a).alias("begin"), (begin + b).alias("end"))
    before = lambda parts, n: F.char_length(F.array_join(F.slice(parts, F.lit(1), n), ""))
    stretches = lambda parts: _let(
        _labels(parts, model, margin),
        lambda labels: F.transform(_spans(labels, "r+", "random"), lambda s: span(before(parts, s["begin"]), before(parts, s["end"]))),
    )
    text = lambda s: F.substring(token, s["begin"] - begin + 1, s["end"] - s["begin"])
    keep = lambda s: (s["end"] - s["begin"] >= RANDOM_LENGTH) & _is_random(text(s), model, margin)
    found = F.filter(_let(F.regexp_extract_all(token, F.lit(PART), F.lit(0)), stretches), keep)
    whole = F.when(_is_random(token, model, margin), F.array(span(F.lit(0), F.char_length(token)))).otherwise(_none())
    return _let(found, lambda f: F.when(F.size(f) > 0, f).otherwise(whole))


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _replaced(text: Column, spans: Column, filler) -> Column:
    """``text`` with ``filler`` for each span; it gets the end of what is written so far, and the span."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    piece = lambda a, s: F.array(F.substring(text, a["at"] + 1, s["begin"] - a["at"]), filler(a["at"], s))
    step = lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["out"], piece(a, s)).alias("out"))
    rest = lambda a: F.substring(text, a["at"] + 1, F.char_length(text))
    return F.aggregate(spans, start, step, lambda a: F.concat(F.array_join(a["out"], ""), rest(a)))


def find_secrets(docs: DataFrame, model: list[float], margin: float = MARGIN) -> DataFrame:
    """``docs`` with two more columns: ``base_spans`` and ``spans``.

    ``docs`` needs ``text``; ``model`` comes from ``train``. Both columns are arrays of
    ``kind``, ``begin`` and ``end`` in code points, ordered by begin. ``spans`` has all of
    ``base_spans`` and, as kind ``random``, other tokens or parts of tokens of 20
    characters or more that are random strings by the models. What is left of a token
    before and after a base span is a token of its own. A null or empty text has no spans. Existing columns named like the two are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ratios = F.from_json(F.lit(json.dumps(model)), "array<double>")
    docs = docs.withColumn("base_spans", base_spans(text))
    blank = lambda at, s: F.repeat(F.lit(" "), s["end"] - F.greatest(at, s["begin"]))
    docs = docs.withColumn("spans", F.when(F.size("base_spans") > 0, _replaced(text, F.col("base_spans"), blank)).otherwise(text))
    rest = F.col("spans")
    tokens = F.regexp_extract_all(rest, F.lit(RANDOM), F.lit(0))
    random = F.zip_with(tokens, _spans(rest, RANDOM, "random"), lambda t, s: _random_spans(t, s["begin"], ratios, margin))
    more = F.when(F.regexp_like(rest, F.lit(RANDOM)), F.flatten(random)).otherwise(_none())
    return docs.withColumn("spans", _sorted(F.concat("base_spans", more)))


def mask_secrets(docs: DataFrame, model: list[float], margin: float = MARGIN) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``.

    Overlapping spans are replaced as one. ``n_chars``, where there is one, follows
    the new text. Texts without secrets, null ones included, stay as they are, and so
    do all other columns, whatever their names.
    """
    found = find_secrets(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), model, margin)
    mask = lambda at, s: F.when(s["begin"] >= at, F.lit(MASK)).otherwise("")
    masked = _replaced(F.col("text"), F.col("spans"), mask)
    changed = F.size("spans") > 0
    masked = found.withColumn("text", F.when(changed, masked).otherwise(F.col("text")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return masked.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
