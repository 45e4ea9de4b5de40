"""Per-client baselines for amount, hour and city, and transaction anomaly scores against them.

No labels are needed. Each client's statistics are smoothed with a bank-wide prior, so clients with little or no
transaction history are scored against the bank-wide baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.limits import BROADCAST_ROWS, CLIENT_CITIES
from nightledger.operators.skew import Lookup, Profile

# Weight of the bank-wide prior, as an equivalent number of client transactions.
PRIOR_WEIGHT = 5
# Width of each time-of-day band, in hours.
BAND_HOURS = 3
# Log amounts are modelled as Student's t with these degrees of freedom and this variance floor.
DEGREES_OF_FREEDOM = 4
MIN_VARIANCE = 0.01

ANOMALY_SCORE_COLUMNS = ("amount_surprise", "hour_surprise", "city_surprise")

_BANDS = range(24 // BAND_HOURS)
_LOG_AMOUNT_EXPR = "ln(1 + abs(double(amt)))"
_HOUR_BAND_EXPR = f"int(hour(trans_date) / {BAND_HOURS})"
_SUM_COLUMNS = (
    "uses",
    "sized",
    "size_sum",
    "size_squares",
    *(f"band_{band}" for band in _BANDS),
)
_CITY_VISITS_EXPR = "aggregate(_stays, 0L, (total, stay) -> total + if(stay.city = terminal_city, stay.uses, 0))"


def learn(resolved_df: DataFrame) -> DataFrame:
    """Aggregate counts and sums per client and city. They are additive, so results for new days can be appended."""
    return resolved_df.groupBy("client_id", "terminal_city").agg(
        F.expr("count(*) AS uses"),
        F.expr("count(amt) AS sized"),
        F.expr(f"sum({_LOG_AMOUNT_EXPR}) AS size_sum"),
        F.expr(f"sum(pow({_LOG_AMOUNT_EXPR}, 2)) AS size_squares"),
        *[
            F.expr(f"count_if({_HOUR_BAND_EXPR} = {band}) AS band_{band}")
            for band in _BANDS
        ],
    )


class ClientBaselines:
    """Baseline lookups built from ``stats_df``, the stored output of ``learn``.

    If it is too large to broadcast, city counts are nested in one row per client, so transactions are shuffled for
    only one join. Clients over the city limit keep one row per city, and these are usually few enough to broadcast.
    """

    def __init__(self, stats_df: DataFrame):
        sum_aggs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS
        ]
        count_aggs = (
            F.count("*").alias("pairs"),
            F.count_distinct("terminal_city").alias("cities"),
        )
        self._bank = stats_df.agg(*sum_aggs, *count_aggs).first()
        num_pairs = self._bank["pairs"]
        num_cities = self._bank["cities"] + 1

        client_key = F.expr("client_id AS _client")
        by_city = stats_df.groupBy(F.expr("terminal_city AS _city"))
        self._cities = Lookup(
            by_city.agg(F.sum("uses").alias("bank_visits")), "_city", num_cities
        )
        if num_pairs <= BROADCAST_ROWS.of(stats_df):
            self._clients = Lookup(
                stats_df.groupBy(client_key).agg(*sum_aggs), "_client", num_pairs
            )
            self._visits = Lookup(_visits(stats_df), "_visitor", num_pairs)
            self._own_visits = F.col("visits")
        else:
            flagged_df = Profile(stats_df, ["terminal_city"], num_pairs).join(
                stats_df, "client_id", _find_clients_over_city_limit(stats_df)
            )
            city_counts = F.expr(
                "collect_list(if(_traveller IS NULL, struct(terminal_city AS city, uses), NULL)) AS _stays"
            )
            self._clients = Lookup(
                flagged_df.groupBy(client_key).agg(*sum_aggs, city_counts),
                "_client",
                num_pairs,
            )
            self._visits = Lookup.stored(
                _visits(flagged_df.filter("_traveller IS NOT NULL")), "_visitor"
            )
            self._own_visits = F.coalesce("visits", F.expr(_CITY_VISITS_EXPR))

    def with_surprise(self, resolved_df: DataFrame, profile: Profile) -> DataFrame:
        """Add ``ANOMALY_SCORE_COLUMNS``, and the log of the client's transaction count as ``experience``.

        Each score is a negative log-likelihood, or 0 if the corresponding amount, time or city is null.
        """
        joined_df = profile.join(resolved_df, "terminal_city", self._cities)
        joined_df = profile.join(joined_df, "client_id", self._clients)
        joined_df = profile.join(
            joined_df,
            "client_id",
            self._visits,
            also=F.expr("terminal_city = _visited"),
        )
        scores = zip(
            ANOMALY_SCORE_COLUMNS,
            (self._amount(), self._hour(), self._city()),
            strict=True,
        )
        return joined_df.select(
            *resolved_df.columns,
            *[F.greatest(value, F.lit(0.0)).alias(name) for name, value in scores],
            F.expr("ln(1 + coalesce(uses, 0)) AS experience"),
        )

    def anomaly_scores(self, resolved_df: DataFrame, profile: Profile) -> DataFrame:
        """Return each transaction's total anomaly ``score``, with its largest component as ``main_reason``."""
        reason_structs = ", ".join(
            f"struct({name} AS size, '{name.split('_')[0]}' AS reason)"
            for name in ANOMALY_SCORE_COLUMNS
        )
        return self.with_surprise(resolved_df, profile).selectExpr(
            "tran_id",
            "client_id",
            "trans_date",
            "amt",
            "terminal_city AS city",
            *ANOMALY_SCORE_COLUMNS,
            f"{' + '.join(ANOMALY_SCORE_COLUMNS)} AS score",
            f"greatest({reason_structs}).reason AS main_reason",
        )

    def _amount(self) -> Column:
        mean, mean_of_squares = (
            _smoothed_mean(
                F.col(name),
                "sized",
                F.lit(self._bank[name] / max(self._bank["sized"], 1)),
            )
            for name in ("size_sum", "size_squares")
        )
        z_squared = (F.expr(_LOG_AMOUNT_EXPR) - mean) ** 2 / F.greatest(
            mean_of_squares - mean**2, F.lit(MIN_VARIANCE)
        )
        return (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_squared / DEGREES_OF_FREEDOM)

    def _hour(self) -> Column:
        band_priors = [
            (self._bank[f"band_{band}"] + 1) / (self._bank["uses"] + len(_BANDS))
            for band in _BANDS
        ]
        count_in_band = F.get(
            F.array(*[f"band_{band}" for band in _BANDS]), F.expr(_HOUR_BAND_EXPR)
        )
        return -F.ln(
            _smoothed_mean(
                count_in_band,
                "uses",
                F.get(F.lit(band_priors), F.expr(_HOUR_BAND_EXPR)),
            )
        )

    def _city(self) -> Column:
        city_prior = (F.coalesce("bank_visits", F.lit(0)) + 1) / (
            self._bank["uses"] + 1
        )
        return F.when(
            F.isnotnull("terminal_city"),
            -F.ln(_smoothed_mean(self._own_visits, "uses", city_prior)),
        )


def _visits(stats_df: DataFrame) -> DataFrame:
    by_client_city = stats_df.groupBy(
        F.expr("client_id AS _visitor"), F.expr("terminal_city AS _visited")
    )
    return by_client_city.agg(F.sum("uses").alias("visits"))


def _find_clients_over_city_limit(stats_df: DataFrame) -> Lookup:
    """Return a lookup of clients with too many cities to collect into one row."""
    city_counts_df = stats_df.groupBy(F.expr("client_id AS _traveller")).count()
    return Lookup.stored(
        city_counts_df.filter(F.col("count") > CLIENT_CITIES.of(stats_df)).drop(
            "count"
        ),
        "_traveller",
    )


def _smoothed_mean(client_sum: Column, count_col: str, prior_mean: Column) -> Column:
    return (F.coalesce(client_sum, F.lit(0)) + PRIOR_WEIGHT * prior_mean) / (
        F.coalesce(count_col, F.lit(0)) + PRIOR_WEIGHT
    )
