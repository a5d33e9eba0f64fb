"""Training the click model with features that compare the user's clicks with the card shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.operators import model as M
from ctrcraft.operators import samples as S
from ctrcraft.operators.joins import broadcast_if_small
from ctrcraft.plans.model import TrainedModel, day_width, store_model
from ctrcraft.plans.model_checks import feature_deviations, part_counts, penalised_fit
from ctrcraft.sources.tables import latest_day, read_table
from ctrcraft.sources.workspace import materialize, workspace

# Cells of the user and of the card that name the same kind of tag.
MATCHING_CELLS = {"style": ("style_clicks", "styleid"), "type": ("type_clicks", "typeid"), "area": ("area_clicks", "areaid")}
STRENGTH = 0.01
COMPARISON = (
    "with_matches boolean, style_matches bigint, type_matches bigint, area_matches bigint, "
    "objective double, test_loss double, auc_roc double"
)


def tags_of_ids(dictionary: DataFrame) -> DataFrame:
    """(id, of_card, kind, tag): what each id of a day's dictionary says about a user ('style_12_3') or a card ('styleid_12').

    An id that the dictionary lists with several features stands for all of them.
    """
    kinds = "|".join(MATCHING_CELLS)
    card, user = (F.regexp_extract("feature", p, 0) != "" for p in (f"^({kinds})id_[0-9]+$", f"^({kinds})_[0-9]+_[0-9]+$"))
    named = dictionary.where(card | user)
    return named.select("id", card.alias("of_card"), F.regexp_extract("feature", f"^({kinds})", 1).alias("kind"), F.regexp_extract("feature", "_([0-9]+)", 1).alias("tag")).distinct()


def with_matches(samples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(dt, sample_id, label, ids, matches): accepted samples of one day, with the kinds of tags that user and card share.

    Samples stay in the partitions of their de-duplication while their ids are looked up.
    """
    cell = lambda kind, of_card, name: F.transform(S.cell_ids(name), lambda i: F.struct(F.lit(kind).alias("kind"), F.lit(of_card).alias("of_card"), i.alias("id")))
    cells = [cell(kind, of_card, name) for kind, names in MATCHING_CELLS.items() for of_card, name in zip((False, True), names, strict=True)]
    rows = materialize(S.accepted_samples(samples).select("dt", "sample_id", F.col("label").cast("int").alias("label"), S.id_set().alias("ids"), F.flatten(F.array(*cells)).alias("_cells")))
    tags = broadcast_if_small(tags_of_ids(dictionary), bound_by=dictionary)
    each = rows.select("dt", "sample_id", F.inline("_cells")).join(tags, ["id", "of_card", "kind"])
    side = lambda of_card: F.collect_set(F.when(F.col("of_card") == of_card, F.struct("kind", "tag")))
    shared = each.groupBy("dt", "sample_id").agg(F.array_intersect(side(False), side(True)).alias("_shared"))
    found = rows.drop("_cells").join(shared, ["dt", "sample_id"], "left")
    kinds = F.coalesce(F.array_distinct("_shared.kind"), F.array().cast("array<string>"))
    return found.withColumn("matches", kinds).drop("_shared")


def match_feature_train_job(
    spark: SparkSession, samples: DataFrame, dictionary: DataFrame, day: str, model_root: str, strength: float = STRENGTH
) -> DataFrame:
    """Fit the click model of ``day`` without and with three features: the user has clicked the card's style, type or area.

    Each model has one weight per feature id, which cannot tell whether a user's tag and a
    card's tag are the same; the three features can. Their weights follow those of the ids, in the order
    of ``MATCHING_CELLS``, and are penalised like them. The model that has them is stored as version
    '<day>-matches'. Returns one row for each model: how many of the day's samples have each match, the
    training objective, and the loss and ROC area on held-out samples. There are no rows if all training samples have one label.
    """
    of_day = dictionary.where(F.col("dt") == day)
    ids = materialize(with_matches(samples.where(F.col("dt") == day), of_day).withColumn("part", S.split_part(F.col("sample_id"))))
    counts = part_counts(ids)
    if counts.get("train", (0, 0))[1] < 2:
        return spark.createDataFrame([], COMPARISON)
    held = ids.agg(*[F.count_if(F.array_contains("matches", kind)) for kind in MATCHING_CELLS]).first()
    size = day_width(ids, dictionary, day)
    extra = [F.when(F.array_contains("matches", kind), F.lit(size + n).cast("bigint")) for n, kind in enumerate(MATCHING_CELLS)]
    rows = []
    for matched in (False, True):
        seen = ids.withColumn("ids", F.concat("ids", F.array_compact(F.array(*extra)))) if matched else ids
        width = size + len(extra) if matched else size
        vectors = materialize(M.vectorize(seen, width).select("sample_id", "label", "part", "features"))
        model, test, (objective, _, loss, area) = penalised_fit(spark, vectors, feature_deviations(seen.where("part = 'train'")), strength)
        rows.append((matched, *held, objective, loss, area))
    found = spark.createDataFrame(rows, COMPARISON)
    trained = TrainedModel(model, width, day, test, counts["train"][0], counts.get("test", (0, 0))[0])
    store_model(spark, trained, model_root, f"{day}-matches", found.where("with_matches"), strength)
    return found


def match_feature_train_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models of the latest day."""
    samples = read_table(spark, tables_dir, "ctr_samples")
    return match_feature_train_job(
        spark, samples, read_table(spark, tables_dir, "feature_code"), latest_day(samples), f"{workspace(spark, tables_dir)}/models"
    )
