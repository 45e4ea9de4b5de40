"""A fraud scoring model trained on analyst labels, to catch fraud that the four rules miss."""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import DAY, timestamp_literal
from nightledger.models import habits
from nightledger.operators import rules
from nightledger.operators.resolve import PERSONAL_DETAILS
from nightledger.operators.skew import Profile
from nightledger.runtime import materialize
from nightledger.sources.warehouse import Batch

MODEL_NOTE = "fraud_score_model"
HABITS_TABLE = "fraud_score_habits"
SCORES_TABLE = "fraud_scores"
QUALITY_TABLE = "fraud_score_quality"

# Further digits are nondeterministic because they depend on floating-point summation order.
SCORE_DIGITS = 6

# History table columns that no signal uses, and that a resolver can prune.
UNUSED_COLUMNS = (
    *PERSONAL_DETAILS,
    "card_since",
    "account_num",
    "terminal_id",
    "terminal_type",
)

_OFFSETS = rules.NEIGHBOUR_OFFSETS | {
    "prev_date": ("trans_date", -1),
    "prev_city": ("terminal_city", -1),
}
# Numeric signals. All others are boolean flags, packed into one bitmask column for shuffles.
_MEASURES = ("size", "haste_before", "haste_after")
# Flags computed before the shuffle by client, so their input columns aren't shuffled.
_EARLY_FLAGS = (
    "withdrawal",
    "deposit",
    "blacklisted",
    "passport_expired",
    "no_contract",
)


def train_and_score(
    batch: Batch, resolved_df: DataFrame, first_scored_day: date, row_count: int
) -> DataFrame:
    """Train on the transactions before ``first_scored_day`` and score those on or after it.

    The model, the scores and the evaluation metrics on the held-out labels are written to ``batch``.
    """
    is_training = F.col("trans_date") < timestamp_literal(first_scored_day)
    signals_df = with_signals(resolved_df.filter("trans_date IS NOT NULL"), row_count)
    profile = _materialize_signals(
        signals_df, is_modelled=~is_training | F.expr("fraud_label IN (0, 1)")
    )
    train(batch, profile.table.filter(is_training), profile)
    scores_df = batch.replace(
        SCORES_TABLE, score(batch, profile.table.filter(~is_training), profile)
    )
    batch.append(
        QUALITY_TABLE,
        quality(scores_df).withColumn("model", F.lit(batch.notes[MODEL_NOTE])),
    )
    return scores_df.drop("fraud_label")


def with_signals(resolved_df: DataFrame, row_count: int) -> DataFrame:
    """Derive signals from each transaction, its passport and contract, and adjacent transactions. Nulls become 0."""
    flagged_df = resolved_df.withColumn(
        "_flags", _pack_flags(map(_signal_columns().get, _EARLY_FLAGS))
    )
    signals = [
        _to_float_or_zero(signal).alias(name)
        for name, signal in (_signal_columns() | _unpacked(_EARLY_FLAGS)).items()
    ]
    return rules.with_neighbours(flagged_df, _OFFSETS, row_count).select(
        "tran_id",
        "trans_date",
        "amt",
        "client_id",
        "terminal_city",
        "fraud_label",
        *signals,
    )


def train(batch: Batch, described: DataFrame, profile: Profile) -> None:
    """Fit and save client baselines on all rows of ``described``, and a logistic regression on the labelled rows.

    One all-zero example per class is added to smooth the model when labels are scarce or missing.
    """
    batch.replace(HABITS_TABLE, habits.learn(described))
    labelled_df = _with_features(
        batch, described.filter("fraud_label IN (0, 1)"), profile
    )
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_feature_names())))
    smoothing_df = batch.spark.range(2, numPartitions=1).select("id", zero_vector)
    training_df = (
        labelled_df.select("fraud_label", "features").union(smoothing_df).persist()
    )
    try:
        model = LogisticRegression(
            labelCol="fraud_label", regParam=1e-3, maxIter=25, tol=1e-4
        ).fit(training_df)
    finally:
        training_df.unpersist()
    batch.notes[MODEL_NOTE] = batch.new_folder(MODEL_NOTE)
    model.save(batch.notes[MODEL_NOTE])


def score(batch: Batch, described: DataFrame, profile: Profile) -> DataFrame:
    """Return each transaction's fraud probability from the saved model, along with its label, if any."""
    model = LogisticRegressionModel.load(batch.notes[MODEL_NOTE])
    fraud_probability = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    scored_df = model.transform(_with_features(batch, described, profile))
    return scored_df.select(
        "tran_id", "trans_date", fraud_probability.alias("score"), "fraud_label"
    )


def quality(scores_df: DataFrame) -> DataFrame:
    """Return one row with the label counts and the area under the ROC curve (``auc``)."""
    labelled_df = scores_df.filter("fraud_label IN (0, 1)")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="fraud_label", numBins=0
    ).evaluate(labelled_df)
    counts_df = labelled_df.selectExpr(
        "count_if(fraud_label = 1) AS frauds", "count_if(fraud_label = 0) AS cleared"
    )
    return counts_df.withColumn(
        "auc", F.when(F.expr("frauds > 0 AND cleared > 0"), auc)
    )


def _materialize_signals(described: DataFrame, is_modelled: Column) -> Profile:
    """Materialize ``described``, nulling the ID and zeroing the signals of rows used only for client baselines.

    ``size`` is derived from the amount, so it is recomputed rather than stored.
    """
    masked_columns = {
        name: _to_float_or_zero(F.when(is_modelled, F.col(name)))
        for name in _signal_columns()
    }
    masked_columns["tran_id"] = F.when(is_modelled, F.col("tran_id"))
    materialized_df = materialize(
        described.withColumns(masked_columns).drop("size"), "zstd"
    )
    return Profile(materialized_df.withColumn("size", _size()), ["tran_id"])


def _with_features(batch: Batch, described: DataFrame, profile: Profile) -> DataFrame:
    """Add the feature vector: the signals, plus anomaly scores against the client's stored baseline."""
    flag_names = [name for name in _signal_columns() if name not in _MEASURES]
    packed_df = described.withColumn(
        "_flags", _pack_flags(map(F.col, flag_names))
    ).drop(*flag_names, "size")
    anomaly_scores_df = habits.ClientBaselines(batch.read(HABITS_TABLE)).with_surprise(
        packed_df, profile
    )
    unpacked_df = anomaly_scores_df.withColumns(
        _unpacked(flag_names) | {"size": _size()}
    ).drop("_flags")
    return unpacked_df.withColumn(
        "features", array_to_vector(F.array(_feature_names()))
    )


def _pack_flags(flags: Iterable[Column]) -> Column:
    return sum(
        F.when(flag.cast("boolean"), 1 << bit).otherwise(0)
        for bit, flag in enumerate(flags)
    )


def _unpacked(names: Iterable[str]) -> dict[str, Column]:
    return {
        name: F.getbit("_flags", F.lit(bit)).cast("float")
        for bit, name in enumerate(names)
    }


def _to_float_or_zero(signal: Column) -> Column:
    return F.coalesce(signal.cast("float"), F.lit(0).cast("float"))


def _size() -> Column:
    return _to_float_or_zero(_signal_columns()["size"])


def _feature_names() -> list[str]:
    return [*_signal_columns(), *habits.ANOMALY_SCORE_COLUMNS, "experience"]


def _signal_columns() -> dict[str, Column]:
    transaction_time = F.col("trans_date")
    return {
        "size": F.expr("ln(1 + abs(double(amt)))"),
        "at_night": F.expr("hour(trans_date) NOT BETWEEN 6 AND 22"),
        "withdrawal": F.expr("oper_type = 'WITHDRAW'"),
        "deposit": F.expr("oper_type = 'DEPOSIT'"),
        "rejected": F.expr("oper_result = 'REJECT'"),
        "after_reject": F.expr("prev_oper_result = 'REJECT'"),
        "after_other_city": F.expr("prev_city != terminal_city"),
        "no_client": F.isnull("client_id"),
        "blacklisted": F.col("blacklisted"),
        "passport_expired": rules.is_passport_expired(transaction_time),
        "no_contract": rules.is_contract_hit(transaction_time),
        "city_hop": rules.is_city_hop_hit(),
        "amount_probe": rules.is_amount_probe_hit(),
        "haste_before": _recency_score("trans_date - prev_date"),
        "haste_after": _recency_score("next_trans_date - trans_date"),
    }


def _recency_score(gap_expr: str) -> Column:
    """Return the log ratio of one day to the time gap, floored at 0."""
    return F.expr(f"greatest(ln({DAY.total_seconds()}D / (1 + bigint({gap_expr}))), 0)")
