"""What the text operators share: whole-text mapping, folds, labelled samples and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfarer.session import run_dir

# Texts handed to Python functions at once; keeps a task's memory to a few hundred texts.
ROWS_AT_ONCE = 256
# Rows that Spark hands to Python at once. Its own default of 10,000 is meant for numbers; so many
# texts take an executor hundreds of megabytes outside its heap.
ROWS_IN_BATCH = 4 * ROWS_AT_ONCE


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand :data:`ROWS_IN_BATCH` rows at once to Python, unless it has a number of its own."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(ROWS_IN_BATCH))


def map_texts(rows: DataFrame, make: Callable[[], Callable[[list[str]], dict[str, object]]], columns: str,
              text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and new ``columns`` (DDL) computed from each whole ``text``; a null text is empty.

    ``make()`` runs once per task and returns a function from a list of texts to one
    equally long list or array per new column. Other columns of ``rows`` are not read. With a
    ``text`` like ``row.text``, a field of a column in ``keep``, the texts travel only once.
    """
    use_small_batches(rows.sparkSession)
    holder, _, field = text.partition(".")
    inside = keep.index(holder) if field and holder in keep else None
    picked = rows.select(*keep, *([] if inside is not None else [F.coalesce(F.col(text), F.lit("")).alias("_text")]))
    added = StructType.fromDDL(columns)
    schema = StructType(list(picked.schema.fields[:len(keep)]) + list(added.fields))
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = work(part.column(part.num_columns - 1).to_pylist() if inside is None else
                            texts_inside(part.column(inside), field))
                new = [v if isinstance(v := made[f.name], pa.Array) else pa.array(v, f.type) for f in types]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *new], [*keep, *added.names])

    return picked.mapInArrow(run, schema)


def texts_inside(rows: pa.StructArray, field: str) -> list[str]:
    """The texts in a field of whole rows; null ones are empty."""
    return [t or "" for t in pc.struct_field(rows, [field]).to_pylist()]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key``: the same under any partitioning.

    With ``by``, a column of few values such as languages, each of them may have an equal part of
    ``most``, so that rare ones are sampled too.
    """
    groups = rows.groupBy(by).count().collect() if by else [(None, rows.count())]
    drawn = (F.xxhash64(F.lit(17), F.col(key)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    shares = {value: most / len(groups) / max(count, 1) for value, count in groups}
    if all(share >= 1 for share in shares.values()):
        return rows
    if not by:
        return rows.filter(drawn < shares[None])
    least = F.create_map(*[F.lit(x) for item in shares.items() for x in item])
    return rows.filter(drawn < least[F.col(by)])


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once below the cluster's shared folder and read them back.

    Later jobs then start from files that outlive any executor.
    """
    spark = rows.sparkSession
    path = run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def unused(name: str, rows: DataFrame) -> str:
    """``name``, lengthened until ``rows`` has no such column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def only(rows: DataFrame, ids: DataFrame, key: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``key`` is (or with ``left_anti`` is not) in ``ids``; nulls equal each other."""
    name = unused("_wanted", rows)
    return rows.join(ids.select(F.col(key).alias(name)), F.col(key).eqNullSafe(F.col(name)), how)


def one_text_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, text`` with every non-null key once; of several texts under one key the greatest counts."""
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias(text)).filter(F.col(key).isNotNull())
    repeated = rows.groupBy(key).count().filter("count > 1").select(key)
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, key, "left_anti").unionByName(
        rows.join(repeated, key, "left_semi").groupBy(key).agg(F.max(text).alias(text)))
