"""Fitted models that can be saved, loaded and used to score unseen parcels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from segmentlab.operators.condensing import condense_measures
from segmentlab.operators.regression import LinearModel
from segmentlab.operators.scaling import MinMaxScaler
from segmentlab.operators.splitting import get_split_conditions
from segmentlab.plans.cluster_models import build_cluster_designs
from segmentlab.plans.extract import filter_single_family_parcels
from segmentlab.plans.preparation import TARGET, derive_size_and_location
from segmentlab.plans.samples import load_train
from segmentlab.plans.segmenter import (
    ENCODER,
    LABEL_COLUMNS,
    PREDICTORS,
    ROOMS,
    Segmenter,
)
from segmentlab.sources.saved import load_or_fit, save_table
from segmentlab.sources.storage import resolve_output_folder
from segmentlab.sources.tables import PARCELS, SALES, read_lookup_tables, read_table


@dataclass(frozen=True)
class ClusterScorer:
    """A least-squares model of the log error on the cluster indicators, with its segmenter."""

    segmenter: Segmenter
    model: LinearModel

    @classmethod
    def fit(cls, train: DataFrame) -> "ClusterScorer":
        """Fit the segmenter and the model from the unscaled train split."""
        segmenter = Segmenter.fit(train)
        [design] = build_cluster_designs(
            ENCODER.transform(segmenter.transform(train)), ["train"]
        )
        return cls(segmenter, design.least_squares())

    @classmethod
    def from_dict(cls, state: Mapping) -> "ClusterScorer":
        """Deserialize a scorer from the output of ``dataclasses.asdict``."""
        return cls(
            Segmenter.from_dict(state["segmenter"]), LinearModel(**state["model"])
        )

    def transform(self, homes: DataFrame) -> DataFrame:
        """Add the four cluster labels, their indicators and ``prediction`` to unscaled homes."""
        encoded = ENCODER.transform(self.segmenter.transform(homes))
        return encoded.withColumn("prediction", self.model.indicator_prediction())


@dataclass(frozen=True)
class MeasureScorer:
    """A least-squares model of the log error on the six scaled measures, with its scaler."""

    scaler: MinMaxScaler
    model: LinearModel

    @classmethod
    def fit(cls, train: DataFrame) -> "MeasureScorer":
        """Fit the scaler and the model from the unscaled train split."""
        scaler = MinMaxScaler.fit(train, PREDICTORS)
        split_conditions = get_split_conditions(["train"])
        design = condense_measures(
            scaler.transform(train), PREDICTORS, TARGET, split_conditions
        )["train"]
        return cls(scaler, design.least_squares())

    @classmethod
    def from_dict(cls, state: Mapping) -> "MeasureScorer":
        """Deserialize a scorer from the output of ``dataclasses.asdict``."""
        return cls(MinMaxScaler(**state["scaler"]), LinearModel(**state["model"]))

    def transform(self, homes: DataFrame) -> DataFrame:
        """Scale the measures of unscaled homes and add ``prediction``."""
        return self.scaler.transform(homes).withColumn(
            "prediction", self.model.prediction()
        )


def read_scorable_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read predictors for single-family parcels with non-null rooms, size, location and value."""
    land_uses = read_lookup_tables(spark, data_dir, ("propertylanduse",))
    parcels = filter_single_family_parcels(
        read_table(spark, data_dir, PARCELS), land_uses
    )
    complete_parcels = derive_size_and_location(parcels).dropna(
        subset=[*ROOMS, "sq_ft", "taxvaluedollarcnt"]
    )
    return complete_parcels.select("parcelid", *PREDICTORS)


def score_unsold_homes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Write and return the predicted log error for single-family homes with no recorded sale.

    The model is loaded from ``cache_dir``. On a cache miss, it is fitted and saved there first.
    """
    scorer = load_or_fit(
        resolve_output_folder(spark, cache_dir or out_dir),
        "cluster_model",
        fit=lambda: ClusterScorer.fit(load_train(spark, data_dir, PREDICTORS)),
        restore=ClusterScorer.from_dict,
    )
    sold_ids = read_table(spark, data_dir, SALES).select("parcelid").distinct()
    unsold = read_scorable_parcels(spark, data_dir).join(
        sold_ids, "parcelid", "left_anti"
    )
    scored = scorer.transform(unsold).select("parcelid", *LABEL_COLUMNS, "prediction")
    return save_table(resolve_output_folder(spark, out_dir) / "scored_parcels", scored)
