"""Reading folders of plain text files line by line, in file order.

Spark divides large files for reading.  Lines keep their order all the same:
every part of a file knows where it starts, and row ids grow within a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLACE = ["path", "part_start", "line_id"]  # orders the lines of a file


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files below ``folder``, with ``file_name`` (its own folder and name) and their :data:`PLACE`.

    A line ends at a line feed or at the end of the file and nowhere else.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    # Paths are written as addresses, in which only "%" introduces an encoded character.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = lines.select(F.col("value").alias("line"), path.alias("path"), F.col("_metadata.file_block_start").alias("part_start"))
    return lines.withColumns({"file_name": F.substring_index("path", "/", -2), "line_id": F.monotonically_increasing_id()})
