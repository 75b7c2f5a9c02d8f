"""Entry points that run each analysis on the archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feltmill.analytics import (
    betting,
    collusion,
    equity,
    frequencies,
    habits,
    holdings,
    leaks,
    money,
    network,
    opponents,
    predictions,
    prizes,
    situations,
    styles,
    survival,
)
from feltmill.functions.clock import intervals_between
from feltmill.functions.sql import add_columns
from feltmill.model.dimensions import dim_hand
from feltmill.model.fact import fact_player_action
from feltmill.model.star import build_star_schema
from feltmill.sources.scratch import output_folder
from feltmill.sources.sinks import write_table
from feltmill.sources.tables import league_hands, player_hands


def player_preflop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's VPIP (voluntarily put in pot), preflop raise and three-bet rates."""
    return frequencies.preflop_stats(player_hands(spark, data_dir))


def continuation_bet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each player makes a continuation bet and folds to one."""
    return frequencies.continuation_bet_stats(player_hands(spark, data_dir))


def showdown_aggression_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's showdown frequency, showdown win rate and postflop aggression."""
    return frequencies.showdown_stats(player_hands(spark, data_dir))


def six_max_style_winrates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare win rates by playing frequencies at six-max no-limit tables."""
    return frequencies.six_max_winrates(player_hands(spark, data_dir))


def position_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's VPIP, PFR and win rate by position, from early position to the big blind."""
    return situations.position_results(player_hands(spark, data_dir))


def three_bet_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-bet profit by position and stack size."""
    return situations.three_bet_profit(player_hands(spark, data_dir))


def blind_steal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and profit of button raises into an unopened pot."""
    return situations.blind_steals(player_hands(spark, data_dir))


def flop_texture_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuation bet frequency and success by flop texture."""
    return situations.flop_textures(player_hands(spark, data_dir))


def bluff_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success counts and mean profit of the owners' bluffs."""
    return situations.bluff_outcomes(player_hands(spark, data_dir))


def approx_bet_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of bet and raise sizes relative to the pot."""
    rows = player_hands(spark, data_dir)
    return betting.bet_size_quantiles(fact_player_action(rows), dim_hand(rows))


def frequent_betting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most common action sequences on each street."""
    return betting.frequent_lines(fact_player_action(player_hands(spark, data_dir)))


def action_mix_by_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action distribution of tournament winners and other players, by buy-in and table size."""
    return betting.action_distribution(build_star_schema(player_hands(spark, data_dir)))


def starting_hand_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's play and win rates for the 169 starting hand classes."""
    return holdings.starting_hand_results(player_hands(spark, data_dir))


def result_strength_position_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the owners' hands by result, hand strength and position, with all subtotals."""
    return holdings.result_cube(fact_player_action(player_hands(spark, data_dir)))


def all_in_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's all-in equity and actual share of the pot."""
    return equity.all_in_equity(player_hands(spark, data_dir)).drop("pot_bb")


def final_table_prize_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's ICM prize equity and actual prize for every final-table hand."""
    return prizes.prize_equities(player_hands(spark, data_dir))


def all_in_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many big blinds each player ran above or below their all-in equity."""
    return equity.all_in_luck(equity.all_in_equity(player_hands(spark, data_dir)))


def tournament_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner's cost, prizes and bounties for each tournament."""
    return money.tournament_profit(player_hands(spark, data_dir))


def owner_roi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's return on investment per currency, by month and in total."""
    return money.roi_by_month(player_hands(spark, data_dir))


def bankroll_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's cumulative profit, drawdown and streak without a prize."""
    return money.bankroll_curve(player_hands(spark, data_dir))


def biggest_swings_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's ten biggest wins and ten biggest losses."""
    return money.biggest_swings(player_hands(spark, data_dir))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each owner's hands across concurrent tournaments."""
    sessions = habits.play_sessions(dim_hand(player_hands(spark, data_dir)))
    return add_columns(
        sessions,
        duration_seconds=intervals_between("session_start", "session_end", "1 SECOND"),
    )


def fatigue_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owners' playing statistics by local hour and elapsed playing time."""
    return habits.fatigue_stats(player_hands(spark, data_dir))


def multi_tabling_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's win rate by number of concurrent tournaments."""
    return habits.multi_tabling_winrates(player_hands(spark, data_dir))


def owner_clock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each owner's time zone offset was constant."""
    return habits.timezone_history(dim_hand(player_hands(spark, data_dir)))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each owner's distinct opponent count, per month and overall."""
    return opponents.distinct_opponents(player_hands(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each pair of players met and the big blinds each won from the other."""
    return opponents.head_to_head(player_hands(spark, data_dir))


def opponent_stats_before_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time statistics for each opponent in each hand, using only the owner's earlier hands."""
    return opponents.stats_before_hand(player_hands(spark, data_dir))


def player_pool_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of players linked by shared hands, such as the public pool and private clubs."""
    return network.player_pools(player_hands(spark, data_dir))


def chip_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by the flow of chips from losers to winners."""
    return network.chip_flow_rank(player_hands(spark, data_dir))


def player_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players by relative finishing order, adjusted for opponent strength."""
    return network.skill_ratings(player_hands(spark, data_dir))


def survival_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival probability at each blind level, by table size."""
    return survival.survival_by_level(player_hands(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by playing style for each player with enough hands."""
    return styles.similar_players(styles.style_points(player_hands(spark, data_dir)))


def player_style_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster players into four styles and write each style's size and mean rates."""
    players, profiles = styles.style_clusters(
        styles.style_points(player_hands(spark, data_dir))
    )
    write_table(profiles, f"{output_folder(spark, output)}/style_profiles")
    return players


def flop_win_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the owner's win probability on the flop; save the model and its error metrics."""
    examples = predictions.flop_win_examples(player_hands(spark, data_dir))
    held_out = predictions.train(examples, "won", output_folder(spark, output))
    return held_out.withColumnRenamed("probability", "win_probability")


def fold_to_bet_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of folding to a postflop bet; save the model and its error metrics."""
    examples = predictions.fold_to_bet_examples(player_hands(spark, data_dir))
    held_out = predictions.train(examples, "folded", output_folder(spark, output))
    return held_out.withColumnRenamed("probability", "fold_probability")


def revealed_strength_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that an opponent's cards improve on the board; save the model and its error metrics."""
    examples = predictions.revealed_strength_examples(player_hands(spark, data_dir))
    held_out = predictions.train(examples, "improved", output_folder(spark, output))
    return held_out.withColumnRenamed("probability", "improved_probability")


def owner_leak_finder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten situations in which each owner most underperforms winning players."""
    return leaks.owner_leaks(player_hands(spark, data_dir))


def collusion_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every pair of players who shared a hand for soft play, chip dumping and collusion rings."""
    return collusion.screen_pairs(player_hands(spark, data_dir))


def league_collusion_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collusion screening on hands submitted by leagues for fair-play review."""
    return collusion.screen_pairs(league_hands(spark, data_dir))
