"""Secrets in free text: known credential shapes, and strings too random to be prose.

Three patterns find credentials by their shape.  Beside them, every long run
of encoding characters is put through a battery of randomness tests.  Each asks
how much likelier the run is as a random string of its own alphabet than as
ordinary text:

* alphabet: ordinary text prefers some letters, random strings use all alike;
* runs: ordinary text seldom changes between digits, marks, upper and lower case;
* serial correlation: in sequences and paddings, neighbouring characters are
  the same or next to each other in the alphabet.

The first two together are one model of ordinary text, the third is another.
A likelihood ratio of r or more has a chance of at most 1 / r under the model it
is taken against, so the smaller of the two ratios gives the run's p-value,
whatever its alphabet and length.  Runs are then accepted under a
false-discovery rate, separately for each encoding and length band, since short
strings carry little evidence and are many.  The counts behind that control
cover the whole corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carapace.llm.arrays import let, running_total
from carapace.session import cut_lineage, read_table


#: kind, pattern, the group whose length counts, and the least length.
CREDENTIALS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Runs put to the tests: this many or more characters of hex, base32, base36, base64 or base64url.
LEAST_RANDOM = 16
RANDOM_RUN = rf"[A-Za-z0-9+/_-]{{{LEAST_RANDOM},}}={{0,6}}"
RANDOM = "random"

#: Encodings by the size of their alphabet; what fits none of the patterns is base64.
ENCODINGS = {
    "hex": (16, "^([0-9a-f]+|[0-9A-F]+)$"),
    "base32": (32, "^([A-Z2-7]+|[a-z2-7]+)$"),
    "base36": (36, "^([A-Z0-9]+|[a-z0-9]+)$"),
    "base64": (64, ""),
}
#: How often long words, names and paths use each letter from a to z, and each mark, in thousandths.
LETTERS = (69, 16, 52, 43, 118, 19, 23, 17, 68, 6, 11, 50, 37, 69, 72, 37, 2, 68, 69, 83, 28, 11, 8, 9, 12, 2)
MARKS = {"+": 50, "/": 250, "_": 480, "-": 220}
#: In the same, the chance of a digit, mark, upper-case or lower-case letter after each of these, and at the start.
CLASS_CHANGES = (
    (0.691, 0.132, 0.044, 0.133),
    (0.044, 0.055, 0.126, 0.776),
    (0.017, 0.092, 0.646, 0.245),
    (0.008, 0.110, 0.026, 0.855),
    (0.006, 0.104, 0.221, 0.669),
)
#: In sequences and paddings, the chance that a character is the one before, or its neighbour on either side.
STEP = 0.3
#: Upper ends of the length bands that are controlled separately; longer runs form the last one.
BANDS = (23, 32, 48, 64, 128, 512)
_FOUND = "array<struct<start:bigint,end:bigint,found:string>>"


def _spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Code-point spans of all matches of ``pattern``, as array<struct<start, end, found>>.

    The pieces between matches and the matches themselves make up the text, so
    running totals of their lengths give the positions.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    steps = let(between, lambda gaps: F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)))
    zipped = F.arrays_zip(running_total(steps).alias("end"), matches.alias("found"), measured.alias("measured"))
    kept = F.filter(zipped, lambda m: F.length(m["measured"]) >= least)
    spans = F.transform(
        kept, lambda m: F.struct((m["end"] - F.length(m["found"])).alias("start"), m["end"].alias("end"), m["found"].alias("found"))
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_FOUND))


def _ordinary() -> tuple[list[int], list[float]]:
    """By character code: the class, and log10 of the character's share of its class."""
    kinds, shares = [1] * 128, [0.001] * 128
    for digit in range(10):
        kinds[48 + digit], shares[48 + digit] = 0, 0.1
    for mark, share in MARKS.items():
        shares[ord(mark)] = share / 1000
    for i, share in enumerate(LETTERS):
        kinds[65 + i], kinds[97 + i] = 2, 3
        shares[65 + i] = shares[97 + i] = share / 1000
    return kinds, [math.log10(x) for x in shares]


def _score(found: Column) -> Column:
    """How much more random than ordinary text a run looks: encoding and log10 of the p-value."""
    run = F.regexp_replace(found, "=+$", "")
    return let(run, lambda own: let(F.transform(F.split(own, ""), lambda c: F.ascii(c)), lambda codes: _test(own, codes)))


def _test(run: Column, codes: Column) -> Column:
    kinds, shares = map(F.lit, _ordinary())
    changes = F.lit([math.log10(x) for row in CLASS_CHANGES for x in row])
    *small, (largest, (letters, _)) = ENCODINGS.items()
    encoding, size = F.lit(largest), F.lit(float(letters))
    for name, (letters, pattern) in reversed(small):
        encoding, size = F.when(run.rlike(pattern), name).otherwise(encoding), F.when(run.rlike(pattern), float(letters)).otherwise(size)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    # get() has no element before the first character, which follows the start.
    before = lambda i: F.coalesce(F.get(kinds, F.get(codes, i - 1)), F.lit(len(CLASS_CHANGES) - 1))
    text = total(F.transform(codes, lambda c, i: F.get(shares, c) + F.get(changes, before(i) * 4 + F.get(kinds, c))))
    near = F.size(F.filter(codes, lambda c, i: F.coalesce(F.abs(c - F.get(codes, i - 1)) <= 1, F.lit(False))))
    n = F.length(run)
    sequence = near * math.log10(STEP) + (n - near) * (math.log10(1 - 3 * STEP) - F.log10(size))
    log_p = F.least(F.greatest(text, sequence) + n * F.log10(size), F.lit(0.0))
    return F.struct(encoding.alias("encoding"), log_p.alias("log_p"))


def _band(run: Column) -> Column:
    return sum((F.when(F.length(run) > edge, 1).otherwise(0) for edge in BANDS), F.lit(0))


def _accepted(runs: DataFrame, rate: float) -> dict[str, float]:
    """Benjamini-Hochberg: the largest log10 p-value accepted, by encoding and band.

    p-values are counted in steps of a tenth of a decade, so the table that
    reaches the driver has one row per encoding and band at most, whatever the
    corpus holds.
    """
    steps = runs.groupBy("stratum", F.ceil(F.col("log_p") * 10).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    by_stratum = Window.partitionBy("stratum")
    upto = F.sum("n").over(by_stratum.orderBy("step"))
    held = steps.select("stratum", "step", upto.alias("upto"), F.sum("n").over(by_stratum).alias("tests")).filter(
        F.col("step") / 10 + F.log10("tests") <= math.log10(rate) + F.log10("upto")
    )
    return {r["stratum"]: r["most"] / 10 for r in held.groupBy("stratum").agg(F.max("step").alias("most")).collect()}


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """Credential spans of every document: the id as ``doc_id``, and ``spans``.

    ``spans`` is an array<struct<start, order, kind, end>> in order of start and
    kind, with code-point positions and exclusive ends.  Kinds are those of
    ``CREDENTIALS``, then ``random`` for runs that only the randomness tests
    found and that touch no other span.  ``rate`` bounds the expected share of
    false discoveries among the latter.  NULL and empty texts have no spans,
    repeated rows are scanned alike, and further columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tested = F.transform(
        _spans(text, RANDOM_RUN, 0, LEAST_RANDOM),
        lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), _band(r["found"]).alias("band"), _score(r["found"]).alias("score")),
    )
    found = [
        F.transform(
            _spans(text, pattern, group, least),
            lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")),
        )
        for order, (kind, pattern, group, least) in enumerate(CREDENTIALS)
    ]
    scanned = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.concat(*found).alias("shaped"), tested.alias("tested")))
    untouched = F.filter("tested", lambda r: ~F.exists("shaped", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    scanned = scanned.withColumn("tested", untouched)
    stratum = lambda r: F.concat_ws(":", r["score"]["encoding"], r["band"])
    runs = scanned.select(F.explode("tested").alias("r"))
    limits = _accepted(runs.select(stratum(F.col("r")).alias("stratum"), "r.score.log_p"), rate)
    limit_of = F.create_map(*[F.lit(x) for item in (limits or {"": 0.0}).items() for x in item])
    added = F.filter(
        "tested",
        lambda r: F.ceil(r["score"]["log_p"] * 10) / 10 <= F.try_element_at(limit_of, stratum(r)),
    )
    added = F.transform(
        added, lambda r: F.struct(r["start"].alias("start"), F.lit(len(CREDENTIALS)).alias("order"), F.lit(RANDOM).alias("kind"), r["end"].alias("end"))
    )
    return scanned.select("doc_id", F.sort_array(F.concat("shaped", added)).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many credentials of each kind it holds and where."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shaped = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[count(kind) for kind, *_ in CREDENTIALS],
        F.sha2(listed(shaped), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(RANDOM),
    )
