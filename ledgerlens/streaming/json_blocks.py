"""Loading blocks that land as JSON files, one block per line.

The stream's checkpoint is the ledger of loaded files: each file is loaded
once, however often the loader runs.  A line counts only as a whole.  One that
is cut short, carries anything behind its value or holds a field of another
type goes to a quarantine folder with the name of its file; it never gives a
half-filled block and never stops the loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.columns import parse_json
from ledgerlens.schema import CHAIN_BLOCKS_SCHEMA
from ledgerlens.session import configure
from ledgerlens.streaming.ingest import MAX_FILES_PER_TRIGGER, path_exists

DAMAGED_SCHEMA = "file string, line string"
# Files count as new however much older than the newest one they are.
NO_AGE_LIMIT = "36500d"
_DAMAGE = "_damage"
_ISO_MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "columnNameOfCorruptRecord": _DAMAGE}


def json_lines_stream(
    spark: SparkSession, folder: str, glob: str = "*", max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Lines of the text files landing in ``folder``, each with its file: ``line, file``."""
    configure(spark)
    reader = spark.readStream.option("pathGlobFilter", glob).option("lineSep", "\n").option("maxFileAge", NO_AGE_LIMIT)
    lines = reader.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def read_block_lines(lines: DataFrame) -> DataFrame:
    """Add ``block``, the line as a row of the block table; null for a damaged line.

    Fields unknown to the table are ignored and missing ones are null.  The
    landing time is ISO text with a zone; all other text stays as it is.
    """
    schema = StructType([*CHAIN_BLOCKS_SCHEMA.fields, StructField(_DAMAGE, StringType())])
    parsed = lines.withColumn("block", F.from_json("line", schema, _ISO_MICROS))
    is_object = F.coalesce(F.schema_of_variant(parse_json("line")).startswith("OBJECT"), F.lit(False))
    sound = is_object & F.col(f"block.{_DAMAGE}").isNull() & F.col("block.block_num").isNotNull()
    return parsed.withColumn("block", F.when(sound, F.col("block").dropFields(_DAMAGE)))


def load_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Store a micro-batch's blocks and damaged lines; a part that is already stored is left as it is."""
    spark = batch.sparkSession
    # An empty last line is no block and no damage.
    read = read_block_lines(batch.where("trim(line) <> ''")).persist()
    try:
        parts = {
            f"{table_path}/load={batch_id}": read.where("block is not null").select("block.*"),
            f"{quarantine_path}/load={batch_id}": read.where("block is null").select("file", "line"),
        }
        for target, rows in parts.items():
            if not path_exists(spark, f"{target}/_SUCCESS"):
                rows.write.mode("append").parquet(target)
    finally:
        read.unpersist()


def start_json_load(
    lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load landed JSON blocks into the block table at ``table_path``.

    By default all files landed since the last run are loaded, then the stream
    stops; pass another ``trigger`` to follow the folder.
    """
    writer = lines.writeStream.foreachBatch(lambda rows, n: load_batch(rows, n, table_path, quarantine_path))
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_loaded_blocks(spark: SparkSession, table_path: str) -> DataFrame:
    """The block table that the loader wrote (empty when nothing is loaded yet)."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], CHAIN_BLOCKS_SCHEMA)
    return spark.read.schema(CHAIN_BLOCKS_SCHEMA).parquet(table_path).select(*CHAIN_BLOCKS_SCHEMA.fieldNames())


def read_damaged_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Lines set aside, with the files they came from."""
    if not path_exists(spark, quarantine_path):
        return spark.createDataFrame([], DAMAGED_SCHEMA)
    return spark.read.schema(DAMAGED_SCHEMA).parquet(quarantine_path).select("file", "line")
