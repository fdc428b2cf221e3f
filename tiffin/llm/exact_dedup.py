"""Exact deduplication of a growing directory of documents, using stateful streaming.

The RocksDB state store keeps one entry per digest, with no TTL. Each entry holds the id and
location (file and row) of the first document seen with that digest, but never its text. When a
later document matches an entry, both texts are fetched by location and compared in full, so a hash
collision never drops a document. Results are written to a ledger, one directory per micro-batch.
"""

import math
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    floor,
    lit,
    lower,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tiffin.llm.frames import collapse_whitespace
from tiffin.operators.joins import lookup_join, filter_by_keys
from tiffin.session import default_settings, shuffle_partitions
from tiffin.storage import (
    materialize_as_table,
    list_dirs_containing,
    new_work_dir,
    to_stream_path,
)
from tiffin.streaming.runtime import (
    AVAILABLE_NOW,
    splitting_hot_keys,
    start_query,
    supervise_queries,
)

_DOCUMENT_SCHEMA = "doc_id long, text string"
_DEDUP_RESULT_SCHEMA = "doc_id long, digest binary, other_text string"
# RocksDB would otherwise preallocate 4 MB of local disk per partition, regardless of state size.
_DISABLE_FALLOCATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}
# Passing rows through is much cheaper than sorting them and updating the state.
_PARTITIONS_PER_COPY_TASK = 4
_CHUNK_ROWS = 1000


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet documents at ``source``, keeping state and ledger under ``store``.

    Files may be added to ``source`` at any time, but must not change once read. A restart resumes
    from the checkpoint. The SHA-256 digest is truncated to ``digest_bytes``; a smaller value
    reduces state size without changing which documents are kept. ``batch_bytes`` splits a large
    backlog into micro-batches.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Every input row gets a result, including duplicates, and rows with the same id and
    text get the same result. A row with a null id is kept only if no row with equal text has an
    id. Other columns are ignored, and empty input gives an empty result.
    """

    spark: SparkSession
    source: str
    store: str
    digest_bytes: int = 32
    batch_bytes: int = 256 * 2**30

    def start(self, trigger: str = "1 minute") -> StreamingQuery:
        """Start the streaming query."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        documents = reader.schema(_DOCUMENT_SCHEMA).parquet(
            to_stream_path(self.spark, self.source)
        )
        digest = unhex(sha2(collapse_whitespace(col("text")), 256)).substr(
            1, self.digest_bytes
        )
        incoming = documents.select(digest.alias("digest"), "doc_id", _row_location())
        # Both branches below reuse this shuffle of narrow rows, so each text is read and hashed
        # once. Unlike digests, locations are never skewed.
        incoming = incoming.repartition("location")
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. The batch
        # timestamp is stable across replays, so the first-seen document is never replaced.
        timestamped = incoming.withColumn("batch_time", current_timestamp())
        first_seen = F.min(struct("batch_time", "doc_id", "location"))
        state_entries = timestamped.groupBy("digest").agg(first_seen.alias("witness"))
        n_copy_tasks = math.ceil(
            shuffle_partitions(self.spark) / _PARTITIONS_PER_COPY_TASK
        )
        # Union order matters: with the incoming rows first, Spark leaves an alias in their branch
        # and does not reuse the shuffle.
        combined = state_entries.unionByName(
            incoming.coalesce(n_copy_tasks), allowMissingColumns=True
        )
        writer = combined.writeStream.outputMode("update").foreachBatch(self._record)
        with default_settings(self.spark, _DISABLE_FALLOCATE_CONF):
            return start_query(self.spark, writer, f"{self.store}/checkpoint", trigger)

    def catch_up(self) -> DataFrame:
        """Process all available files and return the decisions for every document seen so far."""
        supervise_queries([self.start(AVAILABLE_NOW)])
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return each document's ``keep_id``, ``group_size``, ``kept`` flag and ``digest``.

        ``keep_id`` is the smallest id among the documents with equal text.
        """
        ledger_dir = f"{self.store}/ledger"
        committed_dirs = [
            f"{ledger_dir}/{name}"
            for name in list_dirs_containing(self.spark, ledger_dir, "_SUCCESS")
        ]
        results = self.spark.read.schema(_DEDUP_RESULT_SCHEMA).parquet(*committed_dirs)
        # Duplicates are adjacent and compress so well that Spark would not split a skewed group
        # automatically. Instead, salt the join key by ledger chunk and repeat the totals per chunk.
        chunk_index = floor(col("_metadata.row_index") / _CHUNK_ROWS)
        results = results.withColumn(
            "piece", F.hash("_metadata.file_path", chunk_index)
        )
        join_keys = ["digest", "other_text", "piece"]
        group_window = Window.partitionBy("digest", "other_text")
        group_stats = results.groupBy(*join_keys).agg(
            F.min(F.min("doc_id")).over(group_window).alias("keep_id"),
            F.sum(count("*")).over(group_window).alias("group_size"),
        )
        keep_id = coalesce("keep_id", "doc_id")
        return lookup_join(
            results, group_stats.filter(col("group_size") > 1), join_keys
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            col("doc_id").eqNullSafe(keep_id).alias("kept"),
            lower(F.hex("digest")).alias("digest"),
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results, unless it is a replay of an already committed batch.

        ``other_text`` is null for the first-seen document and its true duplicates. On a hash
        collision, it holds the document's own text, which is then used as the grouping key.
        """
        spark = batch.sparkSession
        ledger_dir = f"{self.store}/ledger"
        committed_dirs = list_dirs_containing(spark, ledger_dir, "_SUCCESS")
        if any(name.startswith(f"{batch_id}-") for name in committed_dirs):
            # The state store is updated only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        rows = materialize_as_table(batch, "arrivals")
        incoming = rows.filter(col("witness").isNull()).drop("witness")
        first_locations = rows.select(
            "digest", col("witness.location").alias("first")
        ).dropna()
        with splitting_hot_keys(spark):
            joined = materialize_as_table(
                lookup_join(incoming, first_locations, "digest"), "hits"
            )
            is_new = col("location") == col("first")
            new_docs = joined.filter(is_new).select("doc_id", "digest")
            candidates = joined.filter(~is_new)
            results = self._compared(candidates).unionByName(
                new_docs, allowMissingColumns=True
            )
            results.write.parquet(new_work_dir(spark, str(batch_id), ledger_dir))

    def _compared(self, candidates: DataFrame) -> DataFrame:
        """Compare each candidate with its digest's first-seen document, reading only their files."""
        locations = candidates.select(
            explode(array("location", "first")).alias("location")
        )
        files = [
            row.file for row in locations.select("location.file").distinct().collect()
        ]
        source_docs = (
            candidates.sparkSession.read.schema(_DOCUMENT_SCHEMA)
            .parquet(*map(unquote, files))
            .select(_row_location(), "text")
        )
        texts = filter_by_keys(
            source_docs, xxhash64("location"), locations.select(xxhash64("location"))
        )
        texts = texts.withColumn("text", collapse_whitespace(col("text")))
        pairs = lookup_join(
            lookup_join(candidates, texts, "location"),
            texts.toDF("first", "first_text"),
            "first",
        )
        is_missing = col("text").isNull() | col("first_text").isNull()
        other_text = when(
            is_missing, raise_error("a source file has changed since it was read")
        ).when(col("text") != col("first_text"), col("text"))
        return pairs.select("doc_id", "digest", other_text.alias("other_text"))


def _row_location() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("location")
