"""Read files directly from the drop folders, ``<root>/<folder>/<file>``, into the ``landing_files`` schema."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

DROP_ROOT_SETTING = "spark.leafstack.dropFolders"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_landed_files(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """Load one row per file using ``spark.read`` or ``spark.readStream``. Spark skips hidden and empty files."""
    files = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "element_at(split(_metadata.file_path, '/'), -2) AS folder",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "modificationTime AS landed_at",
        "make_valid_utf8(string(content)) AS file_text",
    )
