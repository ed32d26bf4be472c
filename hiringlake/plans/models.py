"""Models trained on the training table.

Rows with ``job_id % 5 = 0`` are held out for evaluation; models learn only from
the others. Both models are fitted with Spark (MLlib and grouped aggregates), so
training data stays distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.config import LEVEL_NAMES
from hiringlake.operators.joins import bounded_broadcast

HOLDOUT = F.col("job_id") % 5 == 0


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(learning rows, evaluation rows)."""
    return df.where(~HOLDOUT), df.where(HOLDOUT)


def job_level_pipeline() -> Pipeline:
    """Character trigrams of the title and words of all texts, TF-IDF, multinomial logistic regression.

    Seniority is stated in the title; trigrams also catch phrases inside longer
    words, which the labelling rules match as plain substrings.
    """
    title_chars = RegexTokenizer(inputCol="title_text", outputCol="title_chars", pattern="", gaps=True,
                                 minTokenLength=1, toLowercase=True)
    grams = NGram(n=3, inputCol="title_chars", outputCol="title_grams")
    words = RegexTokenizer(inputCol="body_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf_grams = HashingTF(inputCol="title_grams", outputCol="tf_grams", numFeatures=1 << 14)
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 14)
    idf_grams = IDF(inputCol="tf_grams", outputCol="f_grams")
    idf_words = IDF(inputCol="tf_words", outputCol="f_words")
    features = VectorAssembler(inputCols=["f_grams", "f_words"], outputCol="features")
    labels = StringIndexer(inputCol="job_level", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[title_chars, grams, words, tf_grams, tf_words, idf_grams, idf_words, features,
                            labels, lr])


def _texts(df: DataFrame) -> DataFrame:
    return df.select(
        "job_id", "job_level",
        F.concat(F.lit("  "), F.lower(F.coalesce("title", F.lit(""))), F.lit("  ")).alias("title_text"),
        F.concat_ws(" ", "title", "job_description", "job_requirement").alias("body_text"),
    )


def fit_job_level(training: DataFrame) -> PipelineModel:
    learn, _ = split(training)
    return job_level_pipeline().fit(_texts(learn))


def predict_job_level(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(job_id, job_level, predicted_level) with predictions mapped back to level names."""
    scored = model.transform(_texts(rows))
    names = model.stages[-2].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_raw", labels=names)
    out = to_name.transform(scored)
    known = F.col("predicted_raw").isin(list(LEVEL_NAMES))
    return out.select("job_id", "job_level",
                      F.when(known, F.col("predicted_raw")).otherwise(F.lit("Staff")).alias("predicted_level"))


def accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.count(F.lit(1)).alias("rows"),
                           F.avg((F.col("predicted_level") == F.col("job_level")).cast("double")).alias("accuracy"))


# Salary model: conditional medians. Candidate groupings, most specific first;
# the plain median (no grouping) is always a candidate.
SALARY_CANDIDATES = [
    ["job_level", "group_job_function_name", "industry_name"],
    ["job_level", "group_job_function_name"],
    ["job_level", "industry_name"],
    ["group_job_function_name"],
    ["industry_name"],
    ["job_level"],
    [],
]


def _key(cols: list[str]):
    return F.to_json(F.struct(*[F.col(c) for c in cols])) if cols else F.lit("{}")


def group_medians(learn: DataFrame, cols: list[str], min_rows: int, accuracy: int = 10000) -> DataFrame:
    """(key, median, rows) per group of at least ``min_rows`` learning rows."""
    t = learn.groupBy(_key(cols).alias("key")).agg(
        F.percentile_approx("salary_max", 0.5, accuracy).alias("median"), F.count(F.lit(1)).alias("rows"))
    return t.where(F.col("rows") >= (min_rows if cols else 1))


def fit_salary_medians(learn: DataFrame, min_rows: int = 20) -> DataFrame:
    """Choose the grouping whose medians predict a validation quarter of the learning
    rows best, then fit it on all learning rows.

    The model is one table (level, key, median, rows): level 0 holds the chosen
    grouping's medians and level 1 the plain median, used where a group is too
    small or unseen. Each candidate is scored by grouped aggregates and a join
    against its median table, which has one row per group.
    """
    valid_mask = F.pmod(F.xxhash64("job_id"), F.lit(4)) == 0
    fit_part, valid_part = learn.where(~valid_mask), learn.where(valid_mask)
    best, best_mae = [], None
    for cols in SALARY_CANDIDATES:
        model = _assemble(fit_part, cols, min_rows)
        mae = predict_salary(model, valid_part).agg(
            F.avg(F.abs(F.col("predicted_salary_max") - F.col("salary_max")))).first()[0]
        if mae is not None and (best_mae is None or mae < best_mae - 1e-9):
            best, best_mae = cols, mae
    return _assemble(learn, best, min_rows)


def _assemble(learn: DataFrame, cols: list[str], min_rows: int) -> DataFrame:
    chosen = group_medians(learn, cols, min_rows).select(
        F.lit(0).alias("level"), F.lit(",".join(cols)).alias("grouping"), "key", "median", "rows")
    overall = group_medians(learn, [], 1).select(
        F.lit(1).alias("level"), F.lit("").alias("grouping"), "key", "median", "rows")
    return chosen.unionByName(overall)


def predict_salary(model: DataFrame, rows: DataFrame) -> DataFrame:
    """(job_id, salary_max, predicted_salary_max): the row's group median, else the
    plain median.

    The model table holds one row per group of the category vocabulary; it is
    broadcast after a size check.
    """
    grouping = model.where(F.col("level") == 0).select("grouping").limit(1).collect()
    cols = [c for c in (grouping[0][0] if grouping else "").split(",") if c]
    groups = bounded_broadcast(model.where(F.col("level") == 0).select(F.col("key").alias("_k"),
                                                                        F.col("median").alias("_m0")))
    overall = model.where(F.col("level") == 1).select("median").first()
    fallback = F.lit(overall[0] if overall else None).cast("double")
    keyed = rows.withColumn("_k", _key(cols)).join(groups, "_k", "left")
    return keyed.select("job_id", "salary_max",
                        F.coalesce(F.col("_m0"), fallback).cast("double").alias("predicted_salary_max"))


def mean_absolute_errors(predictions: DataFrame, learn: DataFrame) -> DataFrame:
    """Model MAE and the MAE of predicting the learning rows' median for every row."""
    median = learn.agg(F.percentile_approx("salary_max", 0.5, 10000)).first()[0]
    return predictions.agg(
        F.avg(F.abs(F.col("predicted_salary_max") - F.col("salary_max"))).alias("model_mae"),
        F.avg(F.abs(F.lit(median) - F.col("salary_max"))).alias("median_mae"),
        F.count(F.lit(1)).alias("rows"))
