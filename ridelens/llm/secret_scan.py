"""Credentials in texts, told from copied examples by how many owners hold them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.groups import stored
from ridelens.session import new_run_dir

#: Kind, pattern, and the group with the credential itself. Where a longer run of
#: the same characters is needed, asking for it in the pattern finds the same matches.
ASSIGNED = r"""(?:(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Tokens without a keyword: 20 or more characters with capital and small letters
#: and digits. What the kinds before it take up is passed over.
OPAQUE = (rf"{ASSIGNED}|{ACCESS}|{HEX}|(?<![A-Za-z0-9+/_=-])"
          r"((?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]+)")
KINDS = [("assign", ASSIGNED, 1), ("access", ACCESS, 0), ("hex", HEX, 0), ("opaque", OPAQUE, 2)]
LEAST_ASSIGNED = 6
BASE_KINDS = 3

CHUNK = 1024
MASK = "[secret]"


def may_hold_secrets(text: Column) -> Column:
    return text.rlike(OPAQUE)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """One row per credential found: where it is, and whether it looks live.

    Returns ``id``, ``version`` (a hash of the text), ``kind`` and its ``rank``
    among the kinds, ``start`` and ``end`` of the match and ``value_start`` of the
    credential in code points, ``digest`` (SHA-256 of the credential), ``n_owners``
    and ``n_repositories`` that hold it anywhere in the table, and ``live``: held
    by fewer than ``example_owners`` owners and made of at least eight different
    characters with a digit among them. Opaque tokens are only given if live, as
    widely copied ones are examples or identifiers. Copies of one text count as one
    holder, the first by owner and repository: a credential doesn't become an
    example because the document around it was copied.

    Null and empty texts hold none. Repeated rows count once. Rows without an id
    are found under the id null; a null owner or repository counts as one more.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(repository_col).alias("repository"),
                        F.col(owner_col).alias("owner"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where(may_hold_secrets(F.col("text"))).withColumn("version", F.xxhash64("text"))
    kinds = F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                 F.transform(F.split("text", pattern, -1), F.length).alias("gaps"),
                 F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.length).alias("lengths"),
                 F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("values"))
        for rank, (kind, pattern, group) in enumerate(KINDS)])
    found = texts.select("id", "repository", "owner", "version", F.explode(kinds).alias("k"))
    found = found.select("id", "repository", "owner", "version", "k.rank", "k.kind", F.posexplode(
        F.arrays_zip(F.col("k.gaps").alias("gap"), F.col("k.lengths").alias("length"), F.col("k.values").alias("value"))
    ).alias("place", "m")).select("*", "m.gap", "m.length", "m.value").drop("m")
    found = found.where("length is not null").distinct()
    # Where a match ends: after all text between matches and all matches up to it.
    so_far = Window.partitionBy("id", "version", "repository", "owner", "rank").orderBy("place")
    found = found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    found = found.where("value <> ''").where((F.col("kind") != "assign") | (F.length("value") >= LEAST_ASSIGNED))
    found = found.select(
        "id", "repository", "owner", "version", "kind", "rank", (F.col("end") - F.col("length")).alias("start"), "end",
        (F.col("end") - F.length("value")).alias("value_start"), F.sha2("value", 256).alias("digest"),
        ((F.size(F.array_distinct(F.split("value", ""))) >= 8) & F.col("value").rlike("[0-9]")).alias("varied"))
    # Counting owners takes a second pass over what was found, but not over the texts.
    found = stored(found, new_run_dir(docs.sparkSession, "secrets"), "found")
    # Each owner's repositories are counted first, so a credential that a third of all rows hold meets no one task.
    held = (found.groupBy("digest", "version").agg(F.min(F.struct("owner", "repository")).alias("holder"))
            .select("digest", "holder.owner", "holder.repository").distinct().groupBy("digest", "owner")
            .agg(F.count("*").alias("n")).groupBy("digest")
            .agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories")))
    return (found.drop("repository", "owner").distinct().join(held, "digest")
            .withColumn("live", F.col("varied") & (F.col("n_owners") < example_owners)).drop("varied")
            .where(F.col("live") | (F.col("rank") < BASE_KINDS)))


def mask_secrets(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every live credential in ``text_col`` replaced by a mark; all else stays as it is.

    Only texts that may hold one are moved between tasks.
    """
    before = Window.partitionBy("id", "version").orderBy("value_start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    cuts = (secrets.where("live").select("id", "version", "value_start", "end").distinct()
            .withColumn("after", F.coalesce(F.max("end").over(before), F.lit(0)))
            .groupBy("id", "version").agg(
                F.array_sort(F.collect_list(F.struct("value_start", "end", "after"))).alias("cuts"),
                F.max("end").alias("last")))
    some = F.coalesce(may_hold_secrets(F.col(text_col)), F.lit(False))
    hit = docs.where(some).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.col("doc").getField(text_col)
    hit = hit.join(cuts, F.col("doc").getField(id_col).eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("version")),
                   "left")
    # Cutting from short chunks costs the same anywhere in a long text.
    hit = hit.withColumn("chunks", F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)))

    def cut(a: Column, b: Column) -> Column:
        first = F.floor(a / CHUNK).cast("int")
        own = F.slice(F.col("chunks"), first + 1, F.floor((b - 1) / CHUNK).cast("int") - first + 1)
        return F.when(b > a, F.array_join(own, "").substr((a % CHUNK + 1).cast("int"), (b - a).cast("int"))).otherwise("")

    masked = F.concat(
        F.array_join(F.transform("cuts", lambda c: F.when(
            c["value_start"] >= c["after"], F.concat(cut(c["after"], c["value_start"]), F.lit(MASK))).otherwise("")), ""),
        cut(F.col("last"), F.length(text).cast("long")))
    masked = F.when(F.col("cuts").isNull(), text).otherwise(masked)
    return docs.where(~some).union(hit.select(
        *[(masked if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns]))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: counts and spans for each, with those that look live."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    span = F.struct("start", "rank", "end", "kind")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_text = find_secrets(docs).groupBy("id", "version").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind, _, _ in KINDS],
        F.count_if("live").alias("n_live"), F.array_sort(F.collect_list(span)).alias("all"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("of"))
    joined = rows.join(by_text, rows["doc_id"].eqNullSafe(by_text["id"]) & (rows["of"] == by_text["version"]), "left")
    base = F.filter("all", lambda s: s["rank"] < BASE_KINDS)
    count = {f"n_{kind}": F.coalesce(f"n_{kind}", F.lit(0)) for kind in ("assign", "access", "hex", "opaque", "live")}
    return joined.select(
        "doc_id", *[count[f"n_{kind}"].alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.coalesce(listed(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("all")), F.lit("")).alias("spans"), count["n_live"].alias("n_live"))
