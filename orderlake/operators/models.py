"""Review sentiment and transaction-risk models learned from human audits.

Features of an event's latest-loaded review: word unigrams and bigrams
(hashed), the star rating (one indicator per value, and one for a missing
rating), and the outputs of the keyword rules. A multinomial logistic
regression is trained with Spark ML on the audits that are not held out.
The regularisation (and, for risk, the decision threshold) is chosen on a
seeded validation share of the training audits, where the learned model
must also beat the keyword rules; otherwise the rules are kept. Training
and scoring are distributed; nothing is collected but the fitted model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.scoring import (
    NEGATIVE,
    NEUTRAL,
    NORMAL,
    POSITIVE,
    SUSPICIOUS,
    anomaly_columns,
    default_rating,
    default_text,
    sentiment_columns,
)
from orderlake.operators.audits import latest_event_copies

SENTIMENTS = (NEGATIVE, NEUTRAL, POSITIVE)
RISKS = (NORMAL, SUSPICIOUS)
RATINGS = (0, 1, 2, 3, 4, 5, 6)
REG_PARAMS = (0.01, 0.1)
RISK_THRESHOLDS = (0.2, 0.3, 0.4, 0.5)
HASH_FEATURES = 1 << 14
HELD_OUT_MODULUS = 5
VALIDATION_MODULUS = 4


def event_features(bronze: DataFrame) -> DataFrame:
    """One row per event ID: text, rating indicators and rule outputs."""
    events = latest_event_copies(bronze.select("event_id", "ingestion_timestamp", "rating", "review_text"))
    text, rating = default_text(F.col("review_text")), default_rating(F.col("rating"))
    sentiment, _ = sentiment_columns(text, rating)
    flag, _ = anomaly_columns(text, rating)
    cols = [
        F.col("event_id"),
        F.lower(text).alias("text"),
        sentiment.alias("rule_sentiment"),
        flag.alias("rule_risk"),
        F.col("rating").isNull().cast("double").alias("f_rating_null"),
        *[(F.col("rating") == r).cast("double").alias(f"f_rating_{r}") for r in RATINGS],
        *[(sentiment == s).cast("double").alias(f"f_rule_{s.lower()}") for s in SENTIMENTS],
        (flag == SUSPICIOUS).cast("double").alias("f_rule_suspicious"),
    ]
    return events.select(*cols).fillna(0.0, subset=[f"f_rating_{r}" for r in RATINGS])


def _pipeline(reg_param: float) -> Pipeline:
    dense = ["f_rating_null", *[f"f_rating_{r}" for r in RATINGS], *[f"f_rule_{s.lower()}" for s in SENTIMENTS],
             "f_rule_suspicious"]
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", minTokenLength=1),
            NGram(n=2, inputCol="words", outputCol="bigrams"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=HASH_FEATURES),
            HashingTF(inputCol="bigrams", outputCol="tf_bigrams", numFeatures=HASH_FEATURES),
            VectorAssembler(inputCols=["tf_words", "tf_bigrams", *dense], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=40,
                               family="multinomial"),
        ]
    )


def training_rows(audits: DataFrame, features: DataFrame, label_col: str, classes: tuple[str, ...]) -> DataFrame:
    """Audits not held out (audit_id not divisible by 5), joined to their event's features."""
    label = F.array_position(F.array(*map(F.lit, classes)), F.col(label_col)) - 1
    rows = (
        audits.where(F.col("audit_id") % HELD_OUT_MODULUS != 0)
        .select("audit_id", "event_id", label.cast("double").alias("label"))
        .join(features, "event_id", "inner")
    )
    # Materialised once in the shared checkpoint folder: every candidate fit
    # and validation pass then starts from these rows, not from bronze.
    return rows.checkpoint()


@dataclass
class FittedModel:
    model: PipelineModel | None
    classes: tuple[str, ...]
    threshold: float | None = None


def _accuracy(df: DataFrame, pred: str) -> float:
    return df.agg(F.avg((F.col(pred) == F.col("label")).cast("double"))).first()[0] or 0.0


def _f1(df: DataFrame, pred: str, positive: float) -> float:
    row = df.agg(
        F.sum(((F.col(pred) == positive) & (F.col("label") == positive)).cast("int")).alias("tp"),
        F.sum(((F.col(pred) == positive) & (F.col("label") != positive)).cast("int")).alias("fp"),
        F.sum(((F.col(pred) != positive) & (F.col("label") == positive)).cast("int")).alias("fn"),
    ).first()
    tp, fp, fn = (row.tp or 0), (row.fp or 0), (row.fn or 0)
    return 0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn)


def _rule_index(classes: tuple[str, ...], rule_col: str):
    return (F.array_position(F.array(*map(F.lit, classes)), F.col(rule_col)) - 1).cast("double")


def fit_sentiment(train: DataFrame, seed: int = 42) -> FittedModel:
    """Pick the regularisation on a validation share; keep rules if they do better."""
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("audit_id")), F.lit(VALIDATION_MODULUS))
    fit_part, val_part = train.where(fold != 0), train.where(fold == 0)
    val_part = val_part.withColumn("rule_pred", _rule_index(SENTIMENTS, "rule_sentiment"))
    best_reg, best_acc = None, _accuracy(val_part, "rule_pred")
    for reg in REG_PARAMS:
        acc = _accuracy(_pipeline(reg).fit(fit_part).transform(val_part), "prediction")
        if acc > best_acc:
            best_reg, best_acc = reg, acc
    if best_reg is None:
        return FittedModel(None, SENTIMENTS)
    return FittedModel(_pipeline(best_reg).fit(train), SENTIMENTS)


def fit_risk(train: DataFrame, seed: int = 42) -> FittedModel:
    """Pick regularisation and threshold by validation F1; keep rules if they do better."""
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("audit_id")), F.lit(VALIDATION_MODULUS))
    fit_part, val_part = train.where(fold != 0), train.where(fold == 0)
    val_part = val_part.withColumn("rule_pred", _rule_index(RISKS, "rule_risk"))
    positive = float(RISKS.index(SUSPICIOUS))
    best, best_f1 = None, _f1(val_part, "rule_pred", positive)
    for reg in REG_PARAMS:
        scored = _pipeline(reg).fit(fit_part).transform(val_part)
        p = vector_to_array("probability")[int(positive)]
        for threshold in RISK_THRESHOLDS:
            f1 = _f1(scored.withColumn("thr_pred", (p >= threshold).cast("double")), "thr_pred", positive)
            if f1 > best_f1:
                best, best_f1 = (reg, threshold), f1
    if best is None:
        return FittedModel(None, RISKS)
    return FittedModel(_pipeline(best[0]).fit(train), RISKS, threshold=best[1])


def predict(fitted: FittedModel, features: DataFrame, rule_col: str, out_col: str) -> DataFrame:
    """One label per event: the model's where one was kept, else the rule's."""
    classes = F.array(*map(F.lit, fitted.classes))
    if fitted.model is None:
        return features.select("event_id", F.col(rule_col).alias(out_col))
    scored = fitted.model.transform(features)
    if fitted.threshold is not None:
        idx = (vector_to_array("probability")[1] >= fitted.threshold).cast("int")
    else:
        idx = F.col("prediction").cast("int")
    return scored.select("event_id", F.element_at(classes, idx + 1).alias(out_col))


def review_sentiment_model(bronze: DataFrame, audits: DataFrame, seed: int = 42) -> DataFrame:
    features = event_features(bronze)
    fitted = fit_sentiment(training_rows(audits, features, "sentiment_label", SENTIMENTS), seed)
    return predict(fitted, features, "rule_sentiment", "predicted_sentiment")


def suspicious_review_model(bronze: DataFrame, audits: DataFrame, seed: int = 42) -> DataFrame:
    features = event_features(bronze)
    fitted = fit_risk(training_rows(audits, features, "risk_label", RISKS), seed)
    return predict(fitted, features, "rule_risk", "predicted_risk")
