"""What an upload changed when it replaced the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.sources import uploads
from vigilkit.sources.tables import PAIR, REQUIRED_COLUMNS


def accepted_in_order(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted files numbered by ``n`` in upload order, each with the ``rows`` of its own and of the file it replaced.

    The windows run over one short row per file.
    """
    receipts = uploads.receipts(files, lines).where("accepted").select("upload_id", "rows")
    in_order = Window.orderBy("uploaded_at", "upload_id")
    return files.select("upload_id", "uploaded_at", "header").join(receipts, on="upload_id").select(
        "upload_id", "header", "rows", F.row_number().over(in_order).alias("n"),
        F.lag("upload_id").over(in_order).alias("previous_id"), F.lag("rows", 1, 0).over(in_order).alias("previous_rows"))


def upload_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per accepted file, beside the accepted file that it replaced.

    ``kept`` counts lines that stand in both, by the required columns as written; a line matches one line at most.
    ``lost_pairs`` counts drug-event pairs that only the replaced file has. The first file replaced nothing.

    Equal lines are counted per file first. Each count then goes to its own file and to the next one,
    so both sides of a comparison meet in an aggregate, without a join of lines with lines.
    """
    accepted = accepted_in_order(files, lines)
    parsed = uploads.conform_lines(lines, accepted, uploads.max_header_width(files), keep_extra=True)
    written = {c: uploads.null_tokens_to_null(F.try_element_at("cells", F.array_position("names", F.lit(c)).cast("int")))
               for c in REQUIRED_COLUMNS}
    counted = (parsed.select("upload_id", *[text.alias(c) for c, text in written.items()])
               .groupBy("upload_id", *REQUIRED_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
               .join(accepted.select("upload_id", "n"), on="upload_id"))
    zero = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("n").alias("n"), F.col("k").alias("now"), zero.alias("then")),
                    F.struct((F.col("n") + 1).alias("n"), zero.alias("now"), F.col("k").alias("then")))
    lines_of = (counted.select(F.explode(sides).alias("side"), *REQUIRED_COLUMNS).select("side.*", *REQUIRED_COLUMNS)
                .groupBy("n", *REQUIRED_COLUMNS).agg(F.sum("now").alias("now"), F.sum("then").alias("then")))
    pairs = lines_of.groupBy("n", *PAIR).agg(F.sum(F.least("now", "then")).alias("kept"), F.sum("now").alias("now"))
    lost = (F.col("now") == 0) & F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull()
    changes = pairs.groupBy("n").agg(F.sum("kept").alias("kept"), F.count_if(lost).alias("lost_pairs"))
    count = lambda name: F.coalesce(name, zero).alias(name)
    return accepted.join(changes, on="n", how="left").select(
        "upload_id", "previous_id", "rows", count("previous_rows"), count("kept"), count("lost_pairs"))
