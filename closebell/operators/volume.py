"""Volume anomaly detection based on each stock's mean and standard deviation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from closebell.functions.barrier import expand_struct_once
from closebell.functions.exact import to_ticks
from closebell.functions.moments import (
    Moments,
    is_spike,
    exact_square,
    integer_mean,
    z_score,
)
from closebell.functions.series import date_ordered_window, trailing_sum
from closebell.operators.star import with_stock_attributes
from closebell.settings import MONTH_DAYS, RETURN_LAGS


def compute_baselines(recent_bars: DataFrame) -> DataFrame:
    """Compute each stock's volume ``baseline`` from ``recent_bars``."""
    return recent_bars.groupBy("stock_id").agg(
        Moments.of(col("volume")).baseline().alias("baseline")
    )


def filter_spikes(bars_with_baseline: DataFrame) -> DataFrame:
    """Return the rows whose volume is a spike relative to ``baseline``, adding ``avg_vol_30d`` and ``z_score``."""
    volume = col("volume")
    baseline = col("baseline")
    metrics = {
        "avg_vol_30d": integer_mean(baseline),
        "z_score": z_score(volume, baseline),
    }
    return (
        bars_with_baseline.filter(is_spike(volume, baseline))
        .withColumns(metrics)
        .drop("baseline")
    )


def find_anomalies(
    bars: DataFrame, recent_bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Find volume spikes of any age against the ``recent_bars`` baseline, sorted by descending date and z-score."""
    bars_with_baseline = bars.select(
        "stock_id", col("trade_date").alias("full_date"), "volume"
    ).join(compute_baselines(recent_bars), "stock_id")
    anomalies = with_stock_attributes(
        filter_spikes(bars_with_baseline), stocks, "ticker", "company_name"
    )
    return anomalies.orderBy(desc("full_date"), desc_nulls_first("z_score"), "ticker")


def with_rolling_baseline(bars: DataFrame, days: int = MONTH_DAYS) -> DataFrame:
    """Add a rolling per-stock volume ``baseline`` over the current bar and the preceding ``days`` days."""
    volume = col("volume")
    bars_with_terms = bars.withColumns(
        {"counted": volume.isNotNull().cast("long"), "squared": exact_square(volume)}
    )
    rolling_moments = Moments(
        *(trailing_sum(term, days) for term in ("counted", "volume", "squared"))
    )
    bars_with_moments = bars_with_terms.select(
        *bars.columns, rolling_moments.pack().alias("moments")
    )
    baseline = Moments.unpack(col("moments")).baseline()
    return bars_with_moments.select(
        *bars.columns, expand_struct_once(struct(baseline.alias("baseline")))
    )


def find_rolling_anomalies(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Find volume spikes against the rolling baseline as of each bar's trade date."""
    return with_stock_attributes(
        filter_spikes(
            with_rolling_baseline(bars.select("stock_id", "trade_date", "volume"))
        ),
        stocks,
        "ticker",
    )


def compute_returns_after_spikes(
    bars: DataFrame, stocks: DataFrame, horizon: int = RETURN_LAGS["return_1m_pct"]
) -> DataFrame:
    """Aggregate forward returns over ``horizon`` bars by sector, separately for spike and non-spike days."""
    close = to_ticks("close")
    forward_pct = col("forward_pct")
    pct_change = (
        (lead(close, horizon).over(date_ordered_window()) - close) * 100 / close
    )
    forward_returns = bars.filter(col("close") > 0).select(
        "stock_id", "trade_date", "volume", pct_change.alias("forward_pct")
    )
    is_anomaly = coalesce(is_spike(col("volume"), col("baseline")), lit(False)).alias(
        "is_anomaly"
    )
    flagged_returns = (
        with_rolling_baseline(forward_returns)
        .filter(forward_pct.isNotNull())
        .select("stock_id", is_anomaly, forward_pct)
    )
    grouped_returns = with_stock_attributes(flagged_returns, stocks, "sector").groupBy(
        "sector", "is_anomaly"
    )
    return grouped_returns.agg(
        count("*").alias("bars"),
        count_if(forward_pct > 0).alias("gains"),
        avg(forward_pct).alias("mean_forward_pct"),
    )


def compute_clipped_baselines(recent_bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each stock's volume baseline with iterative sigma clipping, removing spikes until none remain.

    Only the largest volumes are ever removed, so a single fold over the volumes in descending order covers all passes.
    """
    volume = col("volume")
    volumes_by_stock = (
        recent_bars.groupBy("stock_id")
        .agg(
            sort_array(collect_list(volume), asc=False).alias("volumes"),
            Moments.of(volume).pack().alias("all"),
        )
        .filter(size("volumes") >= 2)
    )
    initial_state = _build_clip_state(lit(0), col("all"), col("all"))
    final_states = volumes_by_stock.select(
        "stock_id",
        "all",
        expand_struct_once(aggregate("volumes", initial_state, _clip_next_volume)),
    )
    retained_moments = Moments.unpack(col("kept"))
    baselines = final_states.select(
        "stock_id",
        col("passes").alias("rounds"),
        retained_moments.size.alias("kept"),
        (col("all.size") - retained_moments.size).alias("removed"),
        retained_moments.baseline()["mean"].alias("mean_volume"),
        retained_moments.baseline()["deviation"].alias("stddev_volume"),
    )
    return with_stock_attributes(baselines, stocks, "ticker")


def _build_clip_state(
    pass_count: Column,
    pass_moments: Column,
    retained_moments: Column,
    done: bool = False,
) -> Column:
    """Build the accumulator: passes that removed a spike, the current pass's baseline moments and retained moments."""
    return struct(
        pass_count.alias("passes"),
        pass_moments.alias("basis"),
        retained_moments.alias("kept"),
        lit(done).alias("done"),
    )


def _clip_next_volume(state: Column, volume: Column) -> Column:
    """Remove the next largest volume if it is a spike in the current pass or a new one; otherwise stop clipping."""
    pass_count = state["passes"]
    pass_moments = state["basis"]
    retained_moments = state["kept"]
    updated_moments = Moments.unpack(retained_moments).without(volume).pack()
    return (
        when(state["done"], state)
        .when(
            is_spike(volume, Moments.unpack(pass_moments).baseline()),
            _build_clip_state(
                greatest(pass_count, lit(1)), pass_moments, updated_moments
            ),
        )
        .when(
            is_spike(volume, Moments.unpack(retained_moments).baseline()),
            _build_clip_state(pass_count + 1, retained_moments, updated_moments),
        )
        .otherwise(
            _build_clip_state(pass_count, pass_moments, retained_moments, done=True)
        )
    )
