"""Find benchmark passages in training documents, with DataFrame operations only.

Every run of ten benchmark words holds one short n-gram whose place in its item
is a multiple of a fixed step.  The hashes of these anchors set bits in a filter
of fixed size that every task gets.  Documents are scanned once against it; only
the places that hit are looked up among the anchors and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Words of a benchmark passage that count as contamination.
WINDOW = 10
#: Words of an anchor; fewer if an item is shorter.
ANCHOR = 3
#: Entries of the filter.
FILTER_SIZE = 1 << 18
#: Anchors up to this number are sent to every task; more are joined as Spark sees fit.
BROADCAST_ANCHORS = 200_000


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _filter(anchors: DataFrame) -> Column:
    """Bits that are set at the entry of each anchor, 32 to a number; their count is the same for any benchmark.

    Spark keeps the text of each plan on the driver, and packed bits keep that text short.
    """
    numbers = [0] * (FILTER_SIZE // 32)
    for (entry,) in anchors.select(F.pmod("short_hash", F.lit(FILTER_SIZE))).distinct().collect():
        numbers[entry // 32] |= 1 << entry % 32
    return F.from_json(F.lit(str(numbers)), "array<long>")


def _is_set(marks: Column, entry: Column) -> Column:
    # The list of one names the entry, so that its hash is computed once.
    return F.exists(F.array(entry), lambda e: F.getbit(F.get(marks, F.shiftright(e, 5)), e.bitwiseAND(31)) == 1)


def _matches(ours: Column, theirs: Column) -> Column:
    """How many words at the start of two lists are equal."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    end = F.array_position(same, F.lit(False))
    return F.when(end == 0, F.size(same)).otherwise(end - 1).cast("int")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents repeat ``WINDOW`` words in a row of an item, or a whole shorter item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside such passages) and
    ``item_ids`` (sorted ids, as strings, of the items found).  Null and empty
    texts have no words, and items without words are never found.  Repeated
    documents are separate rows, and items that share an id count once.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item")).where(F.size("item") > 0)
    size = min(ANCHOR, items.agg(F.min(F.size("item"))).first()[0] or ANCHOR)
    reach = WINDOW - size

    def around(of: str, at: Column) -> list[Column]:
        """Words before an n-gram, nearest first, and words after it, as far as a window reaches."""
        before = F.least(at, F.lit(reach))
        return [F.reverse(F.slice(of, at - before + 1, before)).alias("before"),
                F.slice(of, at + size + 1, F.lit(reach)).alias("after")]

    def ngram(of: str, at: Column) -> list[Column]:
        return [F.get(of, at + i) for i in range(size)]

    # Any WINDOW words in a row hold exactly one n-gram that starts at a multiple of reach + 1.
    place = F.col("place")
    anchors = items.select("item_id", "item", F.explode(F.sequence(F.lit(0), F.size("item") - size, F.lit(reach + 1))).alias("place")).select(
        "item_id", F.size("item").alias("length"), "place", F.array(*ngram("item", place)).alias("ngram"),
        F.hash(*ngram("item", place)).alias("short_hash"), F.struct(*around("item", place)).alias("theirs"))
    marks = _filter(anchors)
    if anchors.count() <= BROADCAST_ANCHORS:
        anchors = F.broadcast(anchors)

    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    docs = docs.select("row", "doc_id", "words", F.size("words").alias("n_words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words")), lambda at: _is_set(marks, F.pmod(F.hash(*ngram("words", at)), F.lit(FILTER_SIZE))))
    near = F.transform(places, lambda at: F.struct(
        at.alias("at"), F.array(*ngram("words", at)).alias("ngram"), F.struct(*around("words", at)).alias("ours")))
    found = docs.select("row", "doc_id", "n_words", F.explode_outer(near).alias("near")).select("row", "doc_id", "n_words", "near.*")
    found = found.join(anchors, "ngram", "left")
    left = _matches(F.col("ours.before"), F.col("theirs.before"))
    right = _matches(F.col("ours.after"), F.col("theirs.after"))
    found = found.withColumn("left", left).withColumn("right", right)
    whole = F.col("left") + size + F.col("right") >= F.least(F.lit(WINDOW), "length")
    hits = F.when(whole, F.sequence(F.col("at") - F.col("left"), F.col("at") + size - 1 + F.col("right")))
    found = found.select("row", "doc_id", "n_words", hits.alias("hits"), F.when(whole, F.col("item_id")).alias("item_id"))
    # Most documents have one row here, so equal passages of a document are merged before the shuffle.
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("hits")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids")).drop("row")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document; ``items_sha256`` is the digest of the comma-joined item ids."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the folder's benchmark; rows with a null id are kept."""
    found = find_passages(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
