"""One day's whole cycle, from raw tables to a model and recommendations, as one run that can be restarted."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.operators.samples import id_set, sample_ids, split_part
from ctrcraft.plans.dictionary import dictionary_build_job, read_dictionary
from ctrcraft.plans.encode_jobs import CARD_CELLS, CUTS_SCHEMA, USER_CELLS, card_feature_encode_job, user_feature_encode_job
from ctrcraft.plans.model import ctr_train_job, feature_selection_job, latest_runs, read_weights
from ctrcraft.plans.recall import user_card_candidates
from ctrcraft.plans.recommend import card_recommendation_job
from ctrcraft.plans.sample_build import sample_build_job
from ctrcraft.plans.samples import EXPORT_SCHEMA, sample_libsvm_export_job
from ctrcraft.schema import SAMPLE_FEATURE_COLUMNS
from ctrcraft.sinks.store import done_days, mark_done, read_stored, write_days
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import workspace

TABLES = ("user_tag_profile", "card_feature_raw", "feature_code", "ctr_samples", "tag_card_candidates")
ENCODING = "kind string, name string, id bigint, cuts array<double>"


class DailyCycle:
    """The steps of one day, each reading from ``root`` what the steps before it stored there.

    ``tables`` are the raw ones of ``TABLES``, by name. Every step replaces its part of the day
    whole, so one that was stopped midway is simply run again.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], day: str, root: str):
        self.spark, self.tables, self.day, self.root = spark, tables, day, root
        self.models = f"{root}/models"

    def stored(self, table: str, schema: str) -> DataFrame:
        """The day's rows of a table that an earlier step stored."""
        fields = self.spark.createDataFrame([], schema).schema
        return read_stored(self.spark, f"{self.root}/{table}", fields).where(F.col("dt") == self.day)

    def dictionary(self) -> DataFrame:
        return read_dictionary(self.spark, self.root).where(F.col("dt") == self.day).select("dt", "feature", "id")

    def users(self) -> DataFrame:
        return self.stored("user_features", ", ".join(f"{c} string" for c in ["uid", *USER_CELLS]))

    def cards(self) -> DataFrame:
        return self.stored("card_features", ", ".join(f"{c} string" for c in ["cid", *CARD_CELLS]))

    def samples(self) -> DataFrame:
        cells = ", ".join(f"{c} string" for c in SAMPLE_FEATURE_COLUMNS)
        return self.stored("samples", f"sample_id bigint, uid string, cid string, label int, {cells}")

    def selected(self) -> DataFrame:
        return self.stored("selected_features", "rank int, id bigint, statistic double")

    def weights(self) -> DataFrame | None:
        """The day's stored weights; none if its training samples have one label only."""
        trained = latest_runs(self.spark, self.models).where(F.col("version") == self.day).count()
        return read_weights(self.spark, self.models, [self.day]) if trained else None

    def build_dictionary(self) -> None:
        t = self.tables
        dictionary_build_job(self.spark, t["user_tag_profile"], t["card_feature_raw"], t["feature_code"], self.day, self.root)

    def encode_users(self) -> None:
        user_feature_encode_job(self.spark, self.tables["user_tag_profile"], self.dictionary(), self.day, self.root)

    def encode_cards(self) -> None:
        card_feature_encode_job(self.spark, self.tables["card_feature_raw"], self.dictionary(), self.day, self.root)

    def build_samples(self) -> None:
        sample_build_job(self.spark, self.tables["ctr_samples"], self.users(), self.cards(), self.day, self.root)

    def export_samples(self) -> None:
        sample_libsvm_export_job(self.spark, self.samples(), self.day, f"{self.root}/export")

    def select_features(self) -> None:
        top = feature_selection_job(self.spark, self.samples(), self.day, f"{self.root}/allow_list/dt={self.day}")
        write_days(top.withColumn("dt", F.lit(self.day)), f"{self.root}/selected_features", [self.day])

    def train(self) -> None:
        """Stores with the model what its ids mean: the dictionary, the cuts and the selected ids of the day."""
        if self.weights() is not None:
            return  # the registry row is written last, so the step had ended
        training = sample_ids(self.samples()).where(split_part(F.col("sample_id")) == "train")
        if training.agg(F.count_distinct("label")).first()[0] < 2:
            return
        none = F.lit(None)
        words = self.dictionary().select("dt", F.lit("feature").alias("kind"), F.col("feature").alias("name"), "id", none.cast("array<double>").alias("cuts"))
        cuts = self.stored("cuts/cards", CUTS_SCHEMA).select("dt", F.lit("cuts"), "column", none.cast("bigint"), "cuts")
        chosen = self.selected().select("dt", F.lit("selected"), none.cast("string"), "id", none.cast("array<double>"))
        write_days(words.union(cuts).union(chosen), f"{self.models}/encoding", [self.day])
        ctr_train_job(self.spark, self.samples(), self.dictionary(), self.day, self.models)

    def recommend(self) -> None:
        weights = self.weights()
        if weights is None:
            return
        profile, candidates = (self.tables[t].where(F.col("dt") == self.day) for t in ("user_tag_profile", "tag_card_candidates"))
        pairs = user_card_candidates(profile, candidates)
        card_recommendation_job(self.spark, pairs, self.users(), self.cards(), weights, self.day, self.root)

    def steps(self) -> dict[str, Callable[[], None]]:
        return {
            "dictionary_build_job": self.build_dictionary,
            "user_feature_encode_job": self.encode_users,
            "card_feature_encode_job": self.encode_cards,
            "sample_build_job": self.build_samples,
            "sample_libsvm_export_job": self.export_samples,
            "feature_selection_job": self.select_features,
            "ctr_train_job": self.train,
            "card_recommendation_job": self.recommend,
        }

    def report(self) -> DataFrame:
        """(step, job, rows, ids): what each step has stored for the day, and how many feature ids that names."""
        indices = F.transform(F.regexp_extract_all("line", F.lit("([0-9]+):"), F.lit(1)), lambda i: i.cast("bigint") - 1)
        one, weights = F.array("id"), self.weights()
        results: list[tuple[DataFrame, Column | None]] = [
            (self.dictionary(), one),
            (self.users(), id_set(USER_CELLS)),
            (self.cards(), id_set(CARD_CELLS)),
            (self.samples(), id_set()),
            (self.stored("export/lines", EXPORT_SCHEMA), indices),
            (self.selected(), one),
            (self.selected().limit(0) if weights is None else weights, one),
            (self.stored("recommendations", "uid string, rank int, cid string, probability double"), None),
        ]

        def counted(step: int, job: str, rows: DataFrame, ids: Column | None) -> DataFrame:
            columns = F.lit(step).alias("step"), F.lit(job).alias("job")
            total = rows.agg(F.count(F.lit(1)).alias("rows"))
            if ids is None:
                return total.select(*columns, "rows", F.lit(None).cast("bigint").alias("ids"))
            different = rows.select(F.explode(ids).alias("id")).agg(F.count_distinct("id").alias("ids"))
            # Both sides are single rows.
            return total.join(different, F.lit(True)).select(*columns, "rows", "ids")

        return reduce(DataFrame.union, [counted(n, job, *result) for n, (job, result) in enumerate(zip(self.steps(), results, strict=True), 1)])


def daily_cycle_job(spark: SparkSession, tables: dict[str, DataFrame], day: str, root: str) -> DataFrame:
    """Run all steps of ``day`` that have not ended yet; returns (step, job, rows, ids), one row per step.

    The dictionary that the first step builds serves all later ones, and the samples built from it feed
    export, selection and training. A step is recorded as ended after its results are stored, so a
    run stopped anywhere goes on with the step that it was in. If all training samples have one
    label, there is no model and there are no recommendations.
    """
    cycle = DailyCycle(spark, tables, day, root)
    for job, step in cycle.steps().items():
        if day not in done_days(spark, f"{root}/progress", f"cycle_{job}"):
            step()
            mark_done(spark, f"{root}/progress", f"cycle_{job}", day)
    return cycle.report()


def daily_cycle_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cycle of the latest day."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLES}
    return daily_cycle_job(spark, tables, latest_day(tables["ctr_samples"]), f"{workspace(spark, tables_dir)}/daily_cycle")
