"""Streaming jobs that maintain tables incrementally from the sales stream.

Late-arriving sales are always included, so there is no watermark and state never expires. State
that grows with the number of sales is kept in Spark's state store, where each batch looks up only
its own keys. The small monthly aggregates and correlations are kept in their output tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.operators.correlation import (
    MOMENTS_SCHEMA,
    PEARSON_R_SQL,
    merge_moments,
    pair_moments,
)
from segmentlab.operators.groups import fill_missing_keys
from segmentlab.operators.skew import standing_join
from segmentlab.plans.preparation import TARGET
from segmentlab.plans.samples import load_train
from segmentlab.plans.scoring import MeasureScorer, read_scorable_parcels
from segmentlab.plans.segmenter import PREDICTORS
from segmentlab.sources.batch_table import BatchTable
from segmentlab.sources.saved import load_or_fit
from segmentlab.sources.storage import Folder, resolve_output_folder, temporary_folder
from segmentlab.sources.tables import PARCELS, SALES, SCHEMAS, to_ddl, read_table
from segmentlab.streaming.runner import process_available_input, stream_table

BatchHandler = Callable[[DataFrame, int], None]

MONITORED_FEATURES = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "taxvaluedollarcnt",
    "yearbuilt",
)


def stream_latest_sale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each parcel's latest sale date, mean log error on that date and sale counts.

    The state store holds overall and daily aggregates for each parcel. The table stores the overall
    aggregates and those for the latest day, and each batch upserts whichever of the two changed.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    schema = (
        "parcelid bigint, overall boolean, last_sale date, n bigint, mean_error double"
    )
    table = BatchTable(
        output_folder / "latest_sales", schema, keys=("parcelid", "overall")
    )
    valid_sales = stream_table(spark, data_dir, SALES).dropna(
        subset=["parcelid", "transactiondate"]
    )
    parcel_stats = aggregate(
        add_columns(valid_sales, day="explode(array(NULL, transactiondate))"),
        ["parcelid", "day"],
        last_sale="max(transactiondate)",
        n="count(*)",
        mean_error=f"avg({TARGET})",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_expr = "max(last_sale) OVER (PARTITION BY parcelid)"
        flagged_df = add_columns(batch_df, overall="day IS NULL", latest=latest_expr)
        table.merge(batch_id, upserts=flagged_df.filter("last_sale = latest"))

    _process_stateful_stream(parcel_stats, output_folder, table, upsert_batch)
    return aggregate(
        table.read(),
        ["parcelid"],
        last_sale="max(last_sale)",
        n_sales="max(n) FILTER (WHERE overall)",
        n_latest="max(n) FILTER (WHERE NOT overall)",
        latest_logerror="max(mean_error) FILTER (WHERE NOT overall)",
    )


def stream_distinct_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop sales with missing values and deduplicate the rest, regardless of ID or arrival time."""
    output_folder = resolve_output_folder(spark, out_dir)
    schema = "parcelid bigint, logerror double, transactiondate date"
    table = BatchTable(output_folder / "distinct_sales", schema)
    valid_sales = stream_table(spark, data_dir, SALES).drop("id").dropna()
    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    distinct_sales = add_columns(valid_sales, logerror="logerror + 0D").dropDuplicates()
    _process_stateful_stream(
        distinct_sales,
        output_folder,
        table,
        lambda df, batch_id: table.merge(batch_id, inserts=df),
    )
    return table.read()


def stream_monthly_error(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean log error and RMSE by county and month of sale."""
    output_folder = resolve_output_folder(spark, out_dir)
    keys = ("fips", "month")
    schema = "fips double, month date, n bigint, error_sum double, square_sum double"
    table = BatchTable(output_folder / "monthly_error", schema, keys)
    counties = read_table(spark, data_dir, PARCELS).select("parcelid", "fips")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = aggregate(
            add_columns(batch_df, month="trunc(transactiondate, 'month')").dropna(
                subset=[*keys, TARGET]
            ),
            keys,
            n="count(*)",
            error_sum=f"sum({TARGET})",
            square_sum=f"sum({TARGET} * {TARGET})",
        )
        with temporary_folder(spark) as temp_folder:
            materialized_df = temp_folder.hold(batch_totals)
            combined_df = materialized_df.unionByName(
                table.read(matching=materialized_df)
            )
            sum_exprs = {
                name: f"sum({name})" for name in ("n", "error_sum", "square_sum")
            }
            table.merge(batch_id, upserts=aggregate(combined_df, keys, **sum_exprs))

    _process_sales_stream(data_dir, output_folder, counties, upsert_batch)
    return table.read().selectExpr(
        *keys, "n", "error_sum / n AS mean_logerror", "sqrt(square_sum / n) AS rmse"
    )


def stream_target_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate each monitored feature with the log error, publishing results after every batch."""
    output_folder = resolve_output_folder(spark, out_dir)
    table = BatchTable(
        output_folder / "correlations", f"feature string, {MOMENTS_SCHEMA}, r double"
    )
    parcels = read_table(spark, data_dir, PARCELS).select(
        "parcelid", *MONITORED_FEATURES
    )
    pairs = [(feature, TARGET) for feature in MONITORED_FEATURES]

    def update_correlations(batch_df: DataFrame, batch_id: int) -> None:
        batch_moments = pair_moments(batch_df, pairs)
        feature_moments = batch_moments.withColumnRenamed("x", "feature").drop("y")
        combined_df = feature_moments.unionByName(table.read().drop("r"))
        table.publish(
            batch_id,
            add_columns(merge_moments(combined_df, ["feature"]), r=PEARSON_R_SQL),
        )

    _process_sales_stream(data_dir, output_folder, parcels, update_correlations)
    correlations = table.read().select("feature", "n", "r")
    return fill_missing_keys(correlations, "feature", MONITORED_FEATURES, zero=["n"])


def stream_score_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each single-family home sale with its predicted log error and residual.

    The model is fitted and saved before the first batch, and later runs reuse it.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    scorer = load_or_fit(
        output_folder,
        "measure_model",
        fit=lambda: MeasureScorer.fit(load_train(spark, data_dir, PREDICTORS)),
        restore=MeasureScorer.from_dict,
    )
    parcels = read_scorable_parcels(spark, data_dir).filter("sq_ft != 0")
    predictions = scorer.transform(parcels).select("parcelid", "prediction")
    schema = f"{to_ddl(SCHEMAS[SALES])}, prediction double, residual double"
    table = BatchTable(output_folder / "scored_sales", schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id, inserts=add_columns(batch_df, residual=f"{TARGET} - prediction")
        )

    _process_sales_stream(data_dir, output_folder, predictions, append_batch)
    return table.read()


def _process_sales_stream(
    data_dir: str, output_folder: Folder, parcels: DataFrame, handler: BatchHandler
) -> None:
    """Call ``handler`` on each sales batch joined to ``parcels``, which is shuffled once per run."""
    with standing_join(parcels, ["parcelid"]) as join:
        writer = stream_table(output_folder.spark, data_dir, SALES).writeStream
        process_available_input(
            writer.foreachBatch(lambda df, batch_id: handler(join(df), batch_id)),
            output_folder,
        )


def _process_stateful_stream(
    stream: DataFrame, output_folder: Folder, table: BatchTable, handler: BatchHandler
) -> None:
    """Run a stateful stream in update mode, passing each batch's changed rows to ``handler``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # This replayed batch is already in the table, but must still update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(batch_df, batch_id)

    process_available_input(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output_folder,
    )
