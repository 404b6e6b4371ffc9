"""Find credentials in texts, also those whose parts give themselves away only together.

Some findings stand alone: assigned passwords and tokens, access key ids and long
hexadecimal keys.  Others are weak: a user name, an opaque string or an endpoint is
harmless by itself.  A weak finding is reported only when at most ``SCOPE`` characters
lie between it and a complementary part: a secret near an identifier or endpoint, or the
other way round.  Parts that overlap don't count for each other, as the path within an
address does not make it a credential.  For each part, running bounds give where the last part
before it ends and the next one starts, so a document with very many parts makes no pairs.

Everything is Spark SQL.  Texts are read once; only findings move.

Null and empty texts have no findings.  Repeated rows are reported each.  Other
columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyrates.sources.sinks import materialize, run_dir

SCOPE = 200  # characters between the parts of one credential

# Kind: role in a credential, pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": ("secret", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": ("identifier", r"AKIA[A-Z0-9]+", 0, 16),
    "hex": ("secret", r"[0-9a-f]{32,}", 0, 32),
    "user": ("identifier", r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3),
    "opaque": ("secret", r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 0, 24),
    "endpoint": ("endpoint", r"""[a-z][a-z0-9+]{1,9}://[^\x20\x09-\x0D"'<>]+""", 0, 8),
}
STRONG = ("assign", "access", "hex")


def _found(text: Column, place: int, pattern: str, group: int) -> Column:
    """For each match: its kind, order, the characters before it since the last, its length and its value's."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    listed = F.transform(
        F.arrays_zip(gaps.alias("gap"), matches.alias("whole"), values.alias("value")),
        lambda x, i: F.struct(F.lit(place).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("size"), F.length(x["value"]).alias("value")),
    )
    return F.when(text.rlike(pattern), F.filter(listed, lambda x: x["size"].isNotNull()))


def find_secrets(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Findings of every document: ``doc_id`` and ``found``, an array of (start, kind, end) in order.

    Positions count characters, the end is exclusive, and ``kind`` is the place in ``KINDS``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = [F.coalesce(_found(text, i, pattern, group), F.array()) for i, (_, pattern, group, _) in enumerate(KINDS.values())]
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*parts).alias("parts"))
    rows = materialize(spark, rows, f"{run_dir(spark, 'secrets')}/parts")

    table = F.array(*[F.struct(F.lit(role).alias("role"), F.lit(least).alias("least"), F.lit(kind in STRONG).alias("strong")) for kind, (role, _, _, least) in KINDS.items()])
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    spans = (
        rows.select("row", F.inline("parts"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value", F.get(table, F.col("kind")).alias("is"))
        .where("value >= is.least")
    )
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def last_end(which: Column) -> Column:
        return F.max(F.when(which, F.col("end"))).over(before)

    def next_start(which: Column) -> Column:
        return F.min(F.when(which, F.col("start"))).over(after)

    secret, strong = F.col("is.role") == "secret", F.col("is.strong")
    inside, cut = last_end(strong) > F.col("start"), next_start(strong) < F.col("end")
    spans = spans.withColumn("free", ~F.coalesce(inside, F.lit(False)) & ~F.coalesce(cut, F.lit(False)))

    # Each part as its two edges, in order: the last end before a part's start and the first start after its end.
    edges = spans.select("row", "kind", "start", "end", "is", "free", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends"))
    edges = edges.withColumn("at", F.when(F.col("ends"), F.col("end")).otherwise(F.col("start")))
    so_far = Window.partitionBy("row").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    to_come = Window.partitionBy("row").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)

    def near(which: Column) -> Column:
        gap = F.when(F.col("ends"), F.min(F.when(which & ~F.col("ends"), F.col("at"))).over(to_come) - F.col("at"))
        return F.coalesce(gap, F.when(~F.col("ends"), F.col("at") - F.max(F.when(which & F.col("ends"), F.col("at"))).over(so_far))) <= SCOPE

    linked = F.coalesce(F.when(secret, near(~secret)).otherwise(near(secret)), F.lit(False))
    spans = edges.withColumn("linked", linked).groupBy("row", "kind", "start", "end", "is", "free").agg(F.max("linked").alias("linked"))
    found = spans.where("is.strong or (free and linked)").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    return rows.select("doc_id", "row").join(found, "row", "left").select("doc_id", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))
