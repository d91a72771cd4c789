"""Removes lines that an earlier document already holds, with built-in functions only.

Line hashes are range-partitioned and sorted by document and position, so that
the first document of every line streams past first. The result is one keep
bitmap for each document that loses lines; texts take no part in the shuffles
that find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from .components import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SLICES = 1024

#: The same rows in DuckDB's SQL, over a table documents(doc_id, text) with distinct ids.
LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), marked AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def text_lines(text: Column) -> Column:
    """The lines of a text; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_bitmaps(docs: DataFrame, min_chars: int = 10, slices: int = SLICES) -> DataFrame:
    """(doc_id, text_hash, keep) for the texts that lose lines.

    ``keep`` has a bit for each line, 64 to a number, lowest bit first: 1 stays,
    0 goes; what lies past its end stays. Lines are compared stripped of white
    space and with A-Z as a-z. A line of at least ``min_chars`` characters stays
    only in the smallest doc_id that holds it.

    A line found everywhere is first settled within ``slices`` groups of
    documents; only each group's first document goes on to the final comparison.
    """
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), CAPITALS, SMALL)
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))).alias("pos", "line")
    )
    hashed = lines.withColumn("line", key).where(F.char_length("line") >= min_chars).select(
        "doc_id", "text_hash", "pos",
        F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int").alias("slice"),
    )
    ranged = stored(hashed, "lines").repartitionByRange("hash", "slice")
    in_slice = Window.partitionBy("hash", "check", "slice").orderBy("doc_id", "pos")
    in_all = Window.partitionBy("hash", "check").orderBy("doc_id", "pos")
    streamed = ranged.withColumn("first_doc", F.first("doc_id").over(in_slice))
    later = streamed.where("doc_id > first_doc")
    leading = streamed.where("doc_id = first_doc").withColumn("first_doc", F.first("doc_id").over(in_all))
    gone = later.union(leading.where("doc_id > first_doc"))

    words = gone.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    by_text = words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("gone"), F.max("word").alias("last")
    )
    keep = F.transform(F.sequence(F.lit(0), "last"), lambda word: F.bitwise_not(F.coalesce(F.try_element_at("gone", word), F.lit(0))))
    return by_text.select("doc_id", "text_hash", keep.alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that stay, plus n_lines and n_dropped.

    Every row comes back, also when all its lines go (its text is then empty).
    Null text counts as one empty line and comes back as empty text. Rows with a
    null doc_id keep all lines. Repeated rows of one doc_id are one document, so
    they keep the same lines. Columns of ``docs`` named n_lines or n_dropped are
    replaced; an empty table gives no rows.
    """
    bitmaps = line_bitmaps(docs.select("doc_id", "text"), min_chars).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("keep").alias("_keep")
    )
    joined = docs.join(bitmaps, (docs.doc_id == F.col("_doc_id")) & (F.xxhash64(docs.text) == F.col("_text_hash")), "left")
    lines = text_lines(docs.text)

    def stays(line: Column, pos: Column) -> Column:
        word = F.get("_keep", F.floor(pos / 64).cast("int"))
        return F.coalesce(F.getbit(word, pos % 64), F.lit(1)) == 1

    kept = F.when(F.col("_keep").isNull(), lines).otherwise(F.filter(lines, stays))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*[docs[c] for c in names], F.size(lines).cast("long").alias("n_lines"), kept.alias("_kept")).select(
        *[F.array_join("_kept", "\n").alias(c) if c == "text" else F.col(c) for c in names],
        "n_lines", (F.col("n_lines") - F.size("_kept")).alias("n_dropped"),
    )


def line_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
