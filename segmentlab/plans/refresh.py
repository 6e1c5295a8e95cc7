"""Incremental refresh of a stored extract from batches of new sales."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.operators.sizing import is_broadcastable_by_count
from segmentlab.plans.extract import EXTRACT_SCHEMA, build_extract
from segmentlab.sources.batch_table import BatchTable
from segmentlab.sources.storage import Folder
from segmentlab.sources.tables import Sources, to_ddl


class StoredExtract:
    """An incrementally maintained extract, equal to ``build_extract`` over all merged sales.

    Each batch writes the extract of its own sales, plus one bookmark per parcel with the latest
    sale date. A bookmark acts as a tombstone for that parcel's earlier-dated rows, including
    late-arriving ones. Merges therefore do not need to read existing data, and a parcel resold
    after the cutoff is permanently excluded. Extract rows and bookmarks are committed atomically,
    so an interrupted merge leaves either the old state or the new one.
    """

    def __init__(self, folder: Folder):
        schema = f"{to_ddl(EXTRACT_SCHEMA)}, is_bookmark boolean"
        self._table = BatchTable(
            folder, schema, keys=("parcelid",), ordered_by="transactiondate"
        )

    def read(self) -> DataFrame:
        """Return the extract as of the last committed merge."""
        return self._table.read("NOT is_bookmark").drop("is_bookmark")

    def merge(self, batch_id: int, sources: Sources) -> None:
        """Merge the new sales in ``sources.sales``, unless ``batch_id`` was already merged."""
        if self._table.has(batch_id):
            return
        valid_sales_df = sources.sales.dropna(subset=["parcelid", "transactiondate"])
        bookmarks_df = aggregate(
            valid_sales_df, ["parcelid"], transactiondate="max(transactiondate)"
        )
        if is_broadcastable_by_count(valid_sales_df):
            batch_keys_df = F.broadcast(valid_sales_df.select("parcelid"))
            sources = replace(
                sources,
                parcels=sources.parcels.join(batch_keys_df, "parcelid", "left_semi"),
            )
        self._table.merge(
            batch_id,
            inserts=add_columns(build_extract(sources), is_bookmark="false"),
            upserts=add_columns(bookmarks_df, is_bookmark="true"),
        )
