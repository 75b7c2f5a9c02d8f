"""Owners' tournament costs and winnings. Amounts are summed as decimals and cast to double only for output."""

from pyspark.sql import DataFrame

from feltmill.functions.clock import format_month
from feltmill.functions.numbers import MONEY_TYPE, buy_in_cost, buy_in_currency
from feltmill.functions.sql import add_columns, named, struct
from feltmill.model.dimensions import dim_tournament
from feltmill.model.net import compute_owner_results
from feltmill.model.rows import usable_rows
from feltmill.operators.firsts import top_n_per_key
from feltmill.operators.running import with_running_aggregates
from feltmill.schema import FILE_ORDER, HAND_KEY, OWNER_HAND_KEY, OWNER_TOURNAMENT_KEY

_ACCOUNT_KEY = ("owner_name", "currency")


def tournament_profit(rows: DataFrame) -> DataFrame:
    """Compute profit per owner and tournament as prize plus bounties minus the cost of one entry."""
    return _build_tournament_ledger(rows).selectExpr(
        *OWNER_TOURNAMENT_KEY,
        "currency",
        *_cast_to_double("cost"),
        "final_rank",
        *_cast_to_double("prize", "bounties", "profit"),
    )


def roi_by_month(rows: DataFrame) -> DataFrame:
    """Compute return on investment per owner, currency and month, with an ``all`` row across months."""
    entries_by_month = add_columns(
        _build_tournament_ledger(rows).filter("currency IS NOT NULL"),
        play_month=f"explode(array({format_month('first_hand_time_cet')}, 'all'))",
    )
    count_exprs = {
        "tournaments": "count(*)",
        "unfinished": "count_if(final_rank = -1)",
        "cashes": "count_if(prize > 0)",
        "wins": "count_if(final_rank = 1)",
    }
    totals = entries_by_month.groupBy(*_ACCOUNT_KEY, "play_month").agg(
        *named(
            **count_exprs,
            cost="CAST(sum(cost) AS double)",
            profit="CAST(sum(profit) AS double)",
        )
    )
    return add_columns(totals, roi="try_divide(profit, cost)")


def bankroll_curve(rows: DataFrame) -> DataFrame:
    """Compute each owner's running profit, peak, drawdown and streak of tournaments without a prize."""
    ledger = _build_tournament_ledger(rows).filter("currency IS NOT NULL")
    running_totals = with_running_aggregates(
        ledger.select(
            *_ACCOUNT_KEY, "tourn_id", "first_hand_time_cet", "prize", "profit"
        ),
        _ACCOUNT_KEY,
        ["first_hand_time_cet", "tourn_id"],
        sums={"tourn_no": "1", "running_profit": "profit"},
    )
    running_maxima = with_running_aggregates(
        running_totals,
        _ACCOUNT_KEY,
        ["tourn_no"],
        maxima={
            "peak": "greatest(running_profit, 0)",
            "last_cash": "if(prize > 0, tourn_no, 0)",
        },
    )
    return add_columns(running_maxima, drawdown="peak - running_profit").selectExpr(
        *_ACCOUNT_KEY,
        "tourn_id",
        "tourn_no",
        *_cast_to_double("profit", "running_profit", "peak", "drawdown"),
        "tourn_no - last_cash AS dry_streak",
    )


def biggest_swings(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each owner's biggest wins and losses in big blinds, for hand review."""
    swings = add_columns(
        compute_owner_results(rows).filter("net_bb <> 0"),
        direction="if(net_bb > 0, 'win', 'loss')",
    )
    keys = ["owner_name", "direction"]
    return top_n_per_key(
        swings, keys, ["abs(net_bb) DESC", *HAND_KEY], top_n, "swing_rank"
    ).select(
        *keys,
        "swing_rank",
        *HAND_KEY,
        "hand_time_cet",
        "big_blind",
        "net_chips",
        "net_bb",
    )


def _build_tournament_ledger(rows: DataFrame) -> DataFrame:
    """Enrich the tournament dimension with the owner's final rank and amounts rounded to whole cents."""
    finish_aggs = {"place": "max(place)", "paid": "max(paid)"}
    owner_rows = add_columns(
        usable_rows(rows).filter("player = owner_name"),
        place="final_rank",
        paid="prize",
    )
    winnings = (
        owner_rows.groupBy(*OWNER_HAND_KEY)
        .agg(*named(**finish_aggs, hunted=f"min_by(bounty_won, {struct(*FILE_ORDER)})"))
        .groupBy(*OWNER_TOURNAMENT_KEY)
        .agg(*named(**finish_aggs, hunted=f"sum(try_cast(hunted AS {MONEY_TYPE}))"))
    )
    entries = add_columns(
        dim_tournament(rows).join(winnings, list(OWNER_TOURNAMENT_KEY), "left"),
        currency=buy_in_currency("buy_in"),
        final_rank="coalesce(place, -1)",
        exact_cost=buy_in_cost("buy_in"),
        exact_prize=f"coalesce(try_cast(paid AS {MONEY_TYPE}), 0)",
        exact_bounties="coalesce(hunted, 0)",
    )
    return add_columns(
        entries,
        **{name: f"round(exact_{name}, 2)" for name in ("cost", "prize", "bounties")},
        profit="round(exact_prize + exact_bounties - exact_cost, 2)",
    )


def _cast_to_double(*columns: str) -> list[str]:
    return [f"CAST({name} AS double) AS {name}" for name in columns]
