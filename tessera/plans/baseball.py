"""Baseball statistics jobs over season rows (``batting``), biographies (``people``), games and
play-by-play.

Season rows may repeat exactly; every job that sums them first removes exact repeats.  The
repeat removal and the per-player season roll-up share one shuffle on ``player_id`` (a hash
partitioning on a subset of the grouping keys satisfies both), and per-season league statistics
are aggregated to one row per year and joined back rather than computed by a window over a few
enormous year partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import session
from tessera.functions.hashing import composite_key, uniform
from tessera.functions.odds import binomial_tails
from tessera.operators import graph, grouping, models, ordering, pairs, stats
from tessera.sources.tables import read_table, stored

COUNTING = ["G", "PA", "AB", "HBP", "SH", "BB", "H", "h1B", "h2B", "h3B", "HR", "R", "RBI"]
NUMERIC_BATTING = ["year_id", "age"] + COUNTING
QUALIFIED_PA = 450


# --------------------------------------------------------------------------- shared building blocks

def distinct_batting(batting: DataFrame) -> DataFrame:
    """Batting rows with exact repeats removed, hash-partitioned by player."""
    return batting.repartition("player_id").distinct()


def with_rates(df: DataFrame) -> DataFrame:
    obp = F.try_divide(F.col("H") + F.col("BB") + F.coalesce(F.col("HBP"), F.lit(0)), F.col("PA"))
    slg = F.try_divide(F.col("h1B") + 2 * F.col("h2B") + 3 * F.col("h3B") + 4 * F.col("HR"), F.col("AB"))
    return (df.withColumn("OBP", obp.cast("double"))
            .withColumn("SLG", slg.cast("double"))
            .withColumn("OPS", F.col("OBP") + F.col("SLG")))


def season_lines(batting: DataFrame) -> DataFrame:
    """One line per (player_id, year_id): stints summed, AVG/OBP/SLG/OPS derived."""
    lines = (distinct_batting(batting)
             .groupBy("player_id", "year_id")
             .agg(grouping.distinct_count("team_id").alias("n_teams"),
                  *[F.sum(c).alias(c) for c in COUNTING]))
    return with_rates(lines).withColumn("AVG", F.try_divide(F.col("H"), F.col("AB")).cast("double"))


def career_totals(batting: DataFrame) -> DataFrame:
    """One row per player: stint, season and team counts, career span, counting sums and rates."""
    careers = (distinct_batting(batting)
               .groupBy("player_id")
               .agg(F.count(F.lit(1)).alias("n_stints"),
                    grouping.distinct_count("year_id").alias("n_seasons"),
                    grouping.distinct_count("team_id").alias("n_teams"),
                    F.min("year_id").alias("beg_year"),
                    F.max("year_id").alias("end_year"),
                    *[F.sum(c).alias(c) for c in COUNTING]))
    return with_rates(careers)


def _batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batting")


def _decade(col: str = "year_id"):
    return (F.floor(F.col(col) / 10) * 10).cast("int")


# --------------------------------------------------------------------------- careers and seasons

CAREER_COLUMNS = ["player_id", "n_stints", "n_seasons", "n_teams", "beg_year", "end_year", *COUNTING,
                  "OBP", "SLG", "OPS"]


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career table per batter, stored under the work folder and returned as read back."""
    return stored(career_totals(_batting(spark, data_dir)).select(*CAREER_COLUMNS), spark, "career_summary")


def season_batting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_lines(_batting(spark, data_dir)).select(
        "player_id", "year_id", "n_teams", "PA", "AB", "H", "HR", "BB", "HBP", "AVG", "OBP", "SLG", "OPS")


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the leader in HR and H (all lines) and OPS (qualified lines); ties to smallest id."""
    lines = season_lines(_batting(spark, data_dir))
    parts = []
    for stat, src in (("HR", lines), ("H", lines), ("OPS", lines.filter(F.col("PA") >= QUALIFIED_PA))):
        best = ordering.extreme_record(src.withColumn("value", F.col(stat).cast("double")), ["year_id"],
                                       "value", ["player_id", "value"], largest=True,
                                       tie_break=[F.col("player_id")])
        parts.append(best.select("year_id", F.lit(stat).alias("stat"), "player_id", "value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def hr_leaders_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = season_lines(_batting(spark, data_dir)).select("year_id", "player_id", "HR")
    return ordering.top_k_with_ties(lines, ["year_id"], [F.col("HR").desc()], 5).select(
        "year_id", "player_id", "HR", F.col("rank").cast("int"))


def _year_moments(lines: DataFrame) -> DataFrame:
    q = F.col("PA") >= QUALIFIED_PA
    aggs = []
    for r in ("OBP", "SLG", "OPS"):
        v = F.when(q, F.col(r))
        aggs += [F.avg(v).alias(f"mean_{r}"), F.stddev_pop(v).alias(f"sd_{r}")]
    return lines.groupBy("year_id").agg(*aggs)


def season_zscore_lines(batting: DataFrame) -> DataFrame:
    lines = season_lines(batting)
    # one row per season: small, so the join is planned as a broadcast at runtime
    moments = _year_moments(lines)
    out = lines.join(moments, "year_id", "left").withColumn("qualified", F.col("PA") >= QUALIFIED_PA)
    for r in ("OBP", "SLG", "OPS"):
        out = out.withColumn(f"z_{r}", F.try_divide(F.col(r) - F.col(f"mean_{r}"), F.col(f"sd_{r}")))
    return out


def season_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_zscore_lines(_batting(spark, data_dir)).select(
        "player_id", "year_id", "qualified", "z_OBP", "z_SLG", "z_OPS")


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    z = season_zscore_lines(_batting(spark, data_dir)).filter("qualified")
    best = F.min_by(F.struct(F.col("z_OPS").alias("z"), F.col("year_id").alias("y")),
                    F.struct(F.when(F.col("z_OPS").isNull(), 1).otherwise(0), -F.col("z_OPS"), F.col("year_id")))
    return (z.groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("n_qualified"),
                 F.count_if(F.col("z_OPS") >= 2.0).alias("n_outstanding"),
                 best.alias("_b"))
            .select("player_id", "n_qualified", "n_outstanding", F.col("_b.z").alias("best_z"),
                    F.when(F.col("_b.z").isNotNull(), F.col("_b.y")).alias("best_year")))


def peak_relative_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = season_lines(_batting(spark, data_dir)).filter((F.col("PA") >= 100) & F.col("OPS").isNotNull())
    year_mean = lines.groupBy("year_id").agg(F.avg("OPS").alias("year_mean"))
    rel = (lines.join(year_mean, "year_id")
           .withColumn("relative_ops", F.col("OPS") / F.col("year_mean")))
    return ordering.extreme_record(rel, ["player_id"], "relative_ops",
                                   ["year_id", "OPS", "year_mean", "relative_ops"],
                                   largest=True, tie_break=[F.col("year_id")])


def running_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = season_lines(_batting(spark, data_dir)).select("player_id", "year_id", "PA", "H", "HR")
    w = Window.partitionBy("player_id").orderBy("year_id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return lines.select(
        "player_id", "year_id",
        F.row_number().over(w).cast("int").alias("season_no"),
        "HR",
        F.sum("PA").over(run).alias("cum_PA"),
        F.sum("H").over(run).alias("cum_H"),
        F.sum("HR").over(run).alias("cum_HR"),
        F.lead("HR").over(w).alias("next_HR"),
        (F.col("HR") - F.lag("HR").over(w)).alias("hr_change"))


def team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps-and-islands: consecutive years share ``year - row_number``."""
    rows = _batting(spark, data_dir).select("player_id", "team_id", "year_id").distinct()
    w = Window.partitionBy("player_id", "team_id").orderBy("year_id")
    islands = rows.withColumn("_island", F.col("year_id") - F.row_number().over(w))
    return (islands.groupBy("player_id", "team_id", "_island")
            .agg(F.min("year_id").alias("beg_year"), F.max("year_id").alias("end_year"))
            .select("player_id", "team_id", "beg_year", "end_year",
                    (F.col("end_year") - F.col("beg_year") + 1).cast("int").alias("n_years")))


def missing_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    years = _batting(spark, data_dir).select("player_id", "year_id").distinct()
    span = years.groupBy("player_id").agg(F.min("year_id").alias("b"), F.max("year_id").alias("e"))
    inner = (span.filter(F.col("e") - F.col("b") >= 2)
             .select("player_id", F.explode(F.sequence(F.col("b") + 1, F.col("e") - 1)).alias("year_id")))
    return inner.join(years, ["player_id", "year_id"], "left_anti")


def hr_binned_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = season_lines(_batting(spark, data_dir)).select((F.floor(F.col("HR") / 5) * 5).cast("bigint").alias("bin"))
    counts = lines.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(F.max("bin").alias("hi"), F.sum("n").alias("total"))
    domain = bounds.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("hi"), F.lit(5).cast("bigint"))).alias("bin"),
                           "total")
    return (domain.join(counts, "bin", "left")
            .select("bin", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_seasons"),
                    (F.coalesce(F.col("n"), F.lit(0)) / F.col("total")).alias("share")))


def league_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_batting(_batting(spark, data_dir)).withColumn("decade", _decade())
    cube = grouping.cube_totals(rows, ["lg_id", "decade", "team_id"],
                                [F.count(F.lit(1)).alias("n_rows"), F.sum("HR").alias("HR"), F.sum("H").alias("H")],
                                relabel=["lg_id"])
    return cube.select("lg_id", "decade", "team_id", "grouping_id", "n_rows", "HR", "H")


# --------------------------------------------------------------------------- rosters and teams

def rosters(batting: DataFrame) -> DataFrame:
    return batting.select("team_id", "year_id", "player_id").distinct()


def roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rosters(_batting(spark, data_dir))
    sizes = r.groupBy("team_id", "year_id").agg(F.count(F.lit(1)).alias("n"))
    nxt = r.select("team_id", (F.col("year_id") - 1).alias("year_id"), "player_id")
    stayed = r.join(nxt, ["team_id", "year_id", "player_id"]).groupBy("team_id", "year_id").agg(
        F.count(F.lit(1)).alias("stayed"))
    successive = sizes.join(sizes.select("team_id", (F.col("year_id") - 1).alias("year_id"), F.col("n").alias("n_next")),
                            ["team_id", "year_id"])
    out = successive.join(stayed, ["team_id", "year_id"], "left").withColumn("stayed", F.coalesce("stayed", F.lit(0)))
    return out.select("team_id", "year_id", F.col("stayed").cast("bigint"),
                      (F.col("n") - F.col("stayed")).cast("bigint").alias("left"),
                      (F.col("n_next") - F.col("stayed")).cast("bigint").alias("arrived"))


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who stayed, left and arrived between a team's consecutive seasons, as sorted lists, and how alike both rosters are.

    ``likeness`` is the share of players of either season who were there in both.  A roster is one short list.
    """
    lists = rosters(_batting(spark, data_dir)).groupBy("team_id", "year_id").agg(F.array_sort(F.collect_list("player_id")).alias("_old"))
    following = lists.select("team_id", (F.col("year_id") - 1).alias("year_id"), F.col("_old").alias("_new"))
    stayed, either = F.array_intersect("_old", "_new"), F.array_union("_old", "_new")
    return lists.join(following, ["team_id", "year_id"]).select(
        "team_id", "year_id", stayed.alias("stayed"), F.array_except("_old", "_new").alias("left"),
        F.array_except("_new", "_old").alias("arrived"), (F.size(stayed) / F.size(either)).alias("likeness"))


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    members = rosters(_batting(spark, data_dir)).select(
        F.concat(F.col("year_id").cast("string"), F.lit(" "), "team_id").alias("roster"), F.col("player_id").alias("player"), "year_id")
    return pairs.shared_groups(members, "roster", "player", "year_id").select(
        "player_a", "player_b", F.col("n").alias("n_seasons"), F.col("least").cast("int").alias("first_year"), F.col("most").cast("int").alias("last_year"))


def team_roster_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    per_player = (distinct_batting(_batting(spark, data_dir))
                  .groupBy("team_id", "year_id", "player_id").agg(F.sum("HR").alias("HR")))
    hitters = F.array_sort(
        F.collect_list(F.when(F.col("HR") > 0, F.struct((-F.col("HR")).alias("k"), F.col("player_id").alias("p"),
                                                         F.col("HR").alias("hr")))))
    return (per_player.groupBy("team_id", "year_id")
            .agg(F.count(F.lit(1)).alias("n_players"),
                 F.array_join(F.array_sort(F.collect_list("player_id")), ",").alias("players"),
                 hitters.alias("_h"))
            .select("team_id", "year_id", "n_players", "players",
                    F.array_join(F.transform("_h", lambda s: F.concat(s["p"], F.lit(":"), s["hr"].cast("string"))),
                                 ";").alias("hr_list")))


def team_win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    games = read_table(spark, data_dir, "games", "year_id", "home_team_id", "away_team_id", "home_runs_ct",
                       "away_runs_ct")
    sides = grouping.symmetrize(games, [
        {"team_id": "home_team_id", "year_id": "year_id", "home": F.lit(1), "rf": "home_runs_ct", "ra": "away_runs_ct"},
        {"team_id": "away_team_id", "year_id": "year_id", "home": F.lit(0), "rf": "away_runs_ct", "ra": "home_runs_ct"},
    ])
    return sides.groupBy("team_id", "year_id").agg(
        F.count(F.lit(1)).alias("G"), F.sum("home").cast("bigint").alias("home_G"),
        F.count_if(F.col("rf") > F.col("ra")).alias("wins"),
        F.count_if(F.col("rf") < F.col("ra")).alias("losses"),
        F.count_if(F.col("rf") == F.col("ra")).alias("ties"),
        F.sum("rf").alias("runs_for"), F.sum("ra").alias("runs_against"))


# --------------------------------------------------------------------------- play-by-play

def distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with resent copies removed, hash-partitioned by game so later per-game and
    per-half-inning windows need no further shuffle."""
    return read_table(spark, data_dir, "game_events").repartition("game_id").dropDuplicates(["game_id", "event_seq"])


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = distinct_plays(spark, data_dir)
    half = Window.partitionBy("game_id", "inn", "inn_home")
    to_end = half.orderBy(F.col("event_seq").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ends = (F.col("is_end_inn") == 1) & (F.col("beg_outs_ct") + F.col("ev_outs_ct") == 3)
    scored = (plays.withColumn("_complete", F.max(F.when(ends, 1).otherwise(0)).over(half))
              .withColumn("runs_to_end", F.sum("ev_runs_ct").over(to_end))
              .filter(F.col("_complete") == 1))
    return (scored.groupBy("beg_outs_ct", F.col("run1_id").isNotNull().alias("on_1b"),
                           F.col("run2_id").isNotNull().alias("on_2b"), F.col("run3_id").isNotNull().alias("on_3b"))
            .agg(F.count(F.lit(1)).alias("n_plays"), F.avg("runs_to_end").alias("mean_runs")))


def win_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = distinct_plays(spark, data_dir)
    end_row = F.when(F.col("is_end_game") == 1, F.struct(
        "event_seq",
        (F.col("away_score") + F.when(F.col("inn_home") == 0, F.col("ev_runs_ct")).otherwise(0)).alias("fa"),
        (F.col("home_score") + F.when(F.col("inn_home") == 1, F.col("ev_runs_ct")).otherwise(0)).alias("fh")))
    game = Window.partitionBy("game_id")
    with_final = plays.withColumn("_final", F.max(end_row).over(game)).filter(F.col("_final").isNotNull())
    bat_home = F.col("inn_home") == 1
    lead = F.when(bat_home, F.col("home_score") - F.col("away_score")).otherwise(F.col("away_score") - F.col("home_score"))
    margin = F.when(bat_home, F.col("_final.fh") - F.col("_final.fa")).otherwise(F.col("_final.fa") - F.col("_final.fh"))
    sit = with_final.select(
        F.least(F.col("inn"), F.lit(9)).cast("int").alias("inn"), F.col("inn_home").cast("int").alias("inn_home"),
        "beg_outs_ct", F.col("run1_id").isNotNull().alias("on_1b"), F.col("run2_id").isNotNull().alias("on_2b"),
        F.col("run3_id").isNotNull().alias("on_3b"),
        F.greatest(F.lit(-5), F.least(F.lit(5), lead)).cast("int").alias("lead"), margin.alias("_m"))
    keys = ["inn", "inn_home", "beg_outs_ct", "on_1b", "on_2b", "on_3b", "lead"]
    n = F.count(F.lit(1))
    return sit.groupBy(*keys).agg(
        n.alias("n_plays"),
        (F.count_if(F.col("_m") > 0) / n).alias("win_rate"),
        (F.count_if(F.col("_m") < 0) / n).alias("loss_rate"),
        (F.count_if(F.col("_m") == 0) / n).alias("tie_rate"))


def reconcile_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = (distinct_plays(spark, data_dir).groupBy("game_id")
             .agg(F.sum(F.when(F.col("inn_home") == 0, F.col("ev_runs_ct")).otherwise(0)).alias("play_away_runs"),
                  F.sum(F.when(F.col("inn_home") == 1, F.col("ev_runs_ct")).otherwise(0)).alias("play_home_runs")))
    games = read_table(spark, data_dir, "games", "game_id", "away_runs_ct", "home_runs_ct").select(
        "game_id", F.col("away_runs_ct").alias("box_away_runs"), F.col("home_runs_ct").alias("box_home_runs"))
    joined = games.join(plays, "game_id", "full")
    same = (F.col("box_away_runs").eqNullSafe(F.col("play_away_runs"))
            & F.col("box_home_runs").eqNullSafe(F.col("play_home_runs")))
    any_null = (F.col("box_away_runs").isNull() | F.col("box_home_runs").isNull()
                | F.col("play_away_runs").isNull() | F.col("play_home_runs").isNull())
    return joined.filter(any_null | ~same).select(
        "game_id", "box_away_runs", "box_home_runs", "play_away_runs", "play_home_runs")


# --------------------------------------------------------------------------- profiles

def batting_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column from per-(column, value) counts.

    The raw table is reduced once to distinct values per column (partial aggregation keeps the
    shuffle at one row per task and value); every statistic, the discrete percentiles included,
    is then exact arithmetic over that compact table.
    """
    b = _batting(spark, data_dir)
    long = b.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                F.col(c).cast("bigint").alias("v")) for c in NUMERIC_BATTING])))
    counts = grouping.value_counts(long, ["column_name"], "v")
    nn = F.col("v").isNotNull()
    basic = counts.groupBy("column_name").agg(
        F.sum("_cnt").alias("n_rows"),
        F.coalesce(F.sum(F.when(~nn, F.col("_cnt"))), F.lit(0)).alias("n_nulls"),
        F.count("v").alias("n_distinct"),
        F.min("v").cast("double").alias("min"), F.max("v").cast("double").alias("max"),
        F.sum(F.col("v") * F.col("_cnt")).cast("double").alias("sum"),
        F.sum(F.when(nn, F.col("_cnt"))).alias("_n"))
    basic = basic.withColumn("mean", F.col("sum") / F.col("_n"))
    spread = (counts.join(basic.select("column_name", "mean"), "column_name")
              .groupBy("column_name")
              .agg(F.sum(F.col("_cnt") * (F.col("v") - F.col("mean")) ** 2).alias("_ss")))
    pct = grouping.discrete_percentiles_from_counts(counts, ["column_name"], "v", [1, 5, 50, 95, 99])
    return (basic.join(spread, "column_name").join(pct, "column_name", "left")
            .select("column_name", "n_rows", "n_nulls", "n_distinct", "min", "max", "sum", "mean",
                    F.sqrt(F.col("_ss") / F.col("_n")).alias("sd"),
                    *[F.col(f"p{p:02d}").cast("double") for p in (1, 5, 50, 95, 99)]))


PEOPLE_STRINGS = ["birth_city", "birth_state", "birth_country", "name_first", "name_last", "name_given", "bats",
                  "throws", "beg_date", "end_date", "college"]


def people_string_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people", *PEOPLE_STRINGS)
    long = people.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s"))
                                           for c in PEOPLE_STRINGS])))
    counts = grouping.value_counts(long, ["column_name"], "s")
    s = F.col("s")
    cnt = F.col("_cnt")
    length = F.length(s)
    return counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(s.isNull(), cnt)), F.lit(0)).cast("bigint").alias("n_nulls"),
        F.coalesce(F.sum(F.when(s == "", cnt)), F.lit(0)).cast("bigint").alias("n_empty"),
        F.count(s).alias("n_distinct"),
        F.min(length).cast("int").alias("min_len"), F.max(length).cast("int").alias("max_len"),
        (F.sum(length * cnt) / F.sum(F.when(s.isNotNull(), cnt))).alias("mean_len"),
        F.min(s).alias("min_value"), F.max(s).alias("max_value"),
        F.coalesce(F.sum(F.when(s.rlike("[^\\x00-\\x7F]"), cnt)), F.lit(0)).cast("bigint").alias("n_nonascii"),
        F.coalesce(F.sum(F.when(s.rlike("^\\s|\\s$"), cnt)), F.lit(0)).cast("bigint").alias("n_padded"))


def player_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "people", "player_id", "birth_year", "birth_month", "birth_day", "beg_date",
                   "end_date")
    birth = F.try_make_timestamp(years=F.col("birth_year"), months=F.coalesce("birth_month", F.lit(1)),
                                 days=F.coalesce("birth_day", F.lit(1)), hours=F.lit(0), mins=F.lit(0),
                                 secs=F.lit(0)).cast("date")
    debut = F.try_to_date(F.col("beg_date"), "yyyy-MM-dd")
    final = F.try_to_date(F.col("end_date"), "yyyy-MM-dd")
    return p.select(
        "player_id", birth.alias("birth_date"),
        (F.col("birth_month").isNotNull() & F.col("birth_day").isNotNull()).alias("birth_date_exact"),
        debut.alias("debut_date"), final.alias("final_date")).select(
        "*", F.datediff("debut_date", "birth_date").alias("debut_age_days"),
        F.datediff("final_date", "debut_date").alias("career_days"))


# --------------------------------------------------------------------------- matching and sets

def people_batting_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people", "player_id").withColumn("in_people", F.lit(True))
    bat = _batting(spark, data_dir).groupBy("player_id").agg(F.count(F.lit(1)).alias("n_batting_rows"))
    j = people.join(bat, "player_id", "full")
    in_b = F.col("n_batting_rows").isNotNull()
    in_p = F.col("in_people").isNotNull()
    return j.select("player_id", in_p.alias("in_people"), in_b.alias("in_batting"),
                    F.coalesce("n_batting_rows", F.lit(0)).alias("n_batting_rows"),
                    F.when(in_p & in_b, "both").when(in_p, "people_only").otherwise("batting_only").alias("status"))


def league_membership_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _batting(spark, data_dir).filter(F.col("lg_id").isin("AL", "NL")).select("player_id", "lg_id")
    m = rows.groupBy("player_id").agg(F.bool_or(F.col("lg_id") == "AL").alias("in_al"),
                                      F.bool_or(F.col("lg_id") == "NL").alias("in_nl"))
    return m.withColumn("membership", F.when(F.col("in_al") & F.col("in_nl"), "both")
                        .when(F.col("in_al"), "al_only").otherwise("nl_only"))


REQUIRED_SEASONS = [1995, 1996, 1997, 1998, 1999, 2000]


def players_all_required_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational division: players holding every required season (count of matched years)."""
    spark_ = _batting(spark, data_dir).sparkSession
    needs = spark_.createDataFrame([(y,) for y in REQUIRED_SEASONS], "year_id int")
    rows = _batting(spark, data_dir).select("player_id", "year_id").join(F.broadcast(needs), "year_id")
    return (rows.groupBy("player_id")
            .agg(F.count_distinct("year_id").alias("_m"), F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("_m") == len(REQUIRED_SEASONS))
            .select("player_id", F.lit(len(REQUIRED_SEASONS)).cast("int").alias("n_required"), "n_rows"))


# --------------------------------------------------------------------------- sampling

def sample_players_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    keep = uniform(F.col("player_id")) < 0.1
    bat = _batting(spark, data_dir).filter(keep).select("player_id", "year_id", "team_id", "G", "PA", "H", "HR")
    ppl = read_table(spark, data_dir, "people", "player_id", "birth_year", "birth_country").filter(keep)
    return bat.join(ppl, "player_id", "left")


def _season_keys(batting: DataFrame) -> DataFrame:
    """Distinct rows with their sampling key and draw; ``_row`` orders rows sharing a key."""
    rows = distinct_batting(batting)
    key = composite_key("player_id", "year_id", "team_id")
    return (rows.withColumn("_key", key).withColumn("u", uniform(F.col("_key")))
            .withColumn("_row", F.to_json(F.struct(*[F.col(c) for c in batting.columns]))))


def sample_seasons_fixed(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` rows with the smallest hash draw: a per-task top-n then a bounded merge."""
    top = _season_keys(_batting(spark, data_dir)).orderBy("u", "_key", "_row").limit(n)
    return top.select(F.row_number().over(Window.orderBy("u", "_key", "_row")).cast("int").alias("pos"),
                      "player_id", "year_id", "team_id", "u")


def sample_seasons_weighted(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Weighted sampling without replacement by exponential priorities ``-ln(u) / weight``."""
    rows = _season_keys(_batting(spark, data_dir)).filter(F.col("PA") > 0)
    rows = rows.withColumn("priority", -F.log(F.col("u")) / F.col("PA"))
    top = rows.orderBy("priority", "_key", "_row").limit(n)
    return top.select(F.row_number().over(Window.orderBy("priority", "_key", "_row")).cast("int").alias("pos"),
                      "player_id", "year_id", "team_id", "PA", "priority")


# --------------------------------------------------------------------------- distributions

def _qualified_ops(batting: DataFrame) -> DataFrame:
    return (season_lines(batting).filter((F.col("PA") >= QUALIFIED_PA) & F.col("OPS").isNotNull())
            .withColumn("decade", _decade()))


def ops_quantiles_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _qualified_ops(_batting(spark, data_dir))
    return v.groupBy("decade").agg(F.count(F.lit(1)).alias("n"),
                                   *[stats.discrete_quantile("OPS", p).alias(f"q{int(p * 100)}")
                                     for p in (0.25, 0.5, 0.75)])


def approx_pa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _batting(spark, data_dir).filter(F.col("PA").isNotNull())
    q = F.percentile_approx("PA", [0.01, 0.5, 0.99], 10000)
    return (rows.groupBy("team_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("team_id", "n", *[F.col("_q")[i].cast("int").alias(name)
                                      for i, name in enumerate(["p01", "p50", "p99"])]))


def ops_moments_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _qualified_ops(_batting(spark, data_dir))
    return v.groupBy("decade").agg(*stats.moments("OPS"))


def walks_vs_power_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = (season_lines(_batting(spark, data_dir)).filter(F.col("PA") >= 200)
             .withColumn("decade", _decade())
             .withColumn("x", F.col("BB") / F.col("PA")).withColumn("y", F.col("HR") / F.col("PA")))
    return lines.groupBy("decade").agg(*stats.linear_fit("x", "y"))


def wilson_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    c = career_totals(_batting(spark, data_dir)).filter(F.col("AB") > 0)
    avg, lo, hi = stats.wilson_interval(F.col("H"), F.col("AB"))
    return c.select("player_id", "H", "AB", avg.alias("avg"), lo.alias("lower"), hi.alias("upper"))


def smoothed_batting_average(spark: SparkSession, data_dir: str, m: float = 300.0) -> DataFrame:
    c = career_totals(_batting(spark, data_dir)).filter(F.col("AB") > 0).select("player_id", "H", "AB")
    prior = c.select(F.sum("H") / F.sum("AB")).scalar()
    return c.select("player_id", "H", "AB", prior.alias("prior"),
                    ((F.col("H") + F.lit(m) * prior) / (F.col("AB") + F.lit(m))).alias("smoothed"))


def bootstrap_mean_ops(spark: SparkSession, data_dir: str, replicates: int = 200) -> DataFrame:
    """Poisson bootstrap: each line enters each replicate with a Poisson(1) weight drawn from a hash
    of (line key, replicate), so replicates are reproducible and need no resampling shuffle."""
    v = _qualified_ops(_batting(spark, data_dir)).select(
        "decade", "OPS", composite_key("player_id", "year_id").alias("_key"))
    exact = v.groupBy("decade").agg(F.count(F.lit(1)).alias("n"), F.avg("OPS").alias("mean"))
    reps = v.select("decade", "OPS", "_key", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("r"))
    reps = reps.withColumn("w", stats.poisson1(uniform(F.concat(F.col("_key"), F.lit("#"), F.col("r").cast("string")))))
    means = (reps.filter(F.col("w") > 0).groupBy("decade", "r")
             .agg((F.sum(F.col("w") * F.col("OPS")) / F.sum("w")).alias("m")))
    spread = means.groupBy("decade").agg(
        F.stddev_samp("m").alias("boot_se"),
        F.percentile("m", 0.025).alias("boot_lo"), F.percentile("m", 0.975).alias("boot_hi"))
    return exact.join(spread, "decade", "left").select("decade", "n", "mean", "boot_se", "boot_lo", "boot_hi")


# --------------------------------------------------------------------------- storage formats

CAREER_JSON_SCHEMA = ("player_id string, n_seasons bigint, HR bigint, "
                      "seasons array<struct<year_id:int,PA:bigint,H:bigint,HR:bigint>>")


def careers_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested career records written as JSON lines and read back with an explicit schema."""
    lines = season_lines(_batting(spark, data_dir))
    records = lines.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_seasons"), F.sum("HR").alias("HR"),
        F.array_sort(F.collect_list(F.struct("year_id", "PA", "H", "HR"))).alias("seasons"))
    path = session.work_path(spark, "careers_json")
    records.write.json(path)
    return spark.read.schema(CAREER_JSON_SCHEMA).json(path)


def people_uniform_chunks(spark: SparkSession, data_dir: str, chunk_rows: int = 1000) -> DataFrame:
    """Biographies numbered in id order and written as one folder per chunk of ``chunk_rows``."""
    ids = read_table(spark, data_dir, "people", "player_id")
    numbered = ordering.number_rows(ids, [F.col("player_id")]).withColumn(
        "chunk", F.floor((F.col("row_no") - 1) / chunk_rows).cast("bigint"))
    path = session.work_path(spark, "people_chunks")
    numbered.repartition("chunk").write.partitionBy("chunk").parquet(path)
    return spark.read.parquet(path).select("player_id", F.col("row_no").cast("bigint"), F.col("chunk").cast("bigint"))


# --------------------------------------------------------------------------- graphs, skylines, clusters

def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of players linked by shared rosters; linking each player to the first of the roster joins the same players as all pairs do."""
    b = _batting(spark, data_dir)
    r = rosters(b)
    first = r.groupBy("team_id", "year_id").agg(F.min("player_id").alias("a"))
    links = r.join(first, ["team_id", "year_id"]).filter(F.col("a") < F.col("player_id")).select("a", F.col("player_id").alias("b")).distinct()
    nodes = b.select(F.col("player_id").alias("node")).distinct()
    comp = graph.connected_components(nodes, links, "node")
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(size, "component").select(F.col("node").alias("player_id"), "component", "component_size")


def career_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    c = career_totals(_batting(spark, data_dir)).select(
        "player_id", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in ("HR", "H", "BB")])
    return ordering.skyline(c, "player_id", ["HR", "H", "BB"])


def cluster_player_careers(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    """k-means over standardised career rates of established hitters."""
    c = career_totals(_batting(spark, data_dir)).filter(F.col("PA") >= 1000).select(
        "player_id", "OBP", "SLG", (F.col("BB") / F.col("PA")).alias("bb_rate"),
        (F.col("HR") / F.col("PA")).alias("hr_rate"))
    feats = ["OBP", "SLG", "bb_rate", "hr_rate"]
    c = c.dropna(subset=feats)
    return models.kmeans_clusters(c, "player_id", feats, k, seed, standardize=True)


def ops_weighted_moments_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate-appearance-weighted mean and variance of qualified OPS per decade, merged from stored
    per-season partial summaries (weight, weighted mean, weighted squared deviations) without
    re-reading the season lines: pooled within-season plus between-season deviations."""
    v = _qualified_ops(_batting(spark, data_dir)).select("decade", "year_id", F.col("PA").cast("double").alias("wt"),
                                                         F.col("OPS").alias("x"))
    parts = weighted_summaries(v, ["decade", "year_id"])
    stored_parts = stored(parts, spark, "ops_season_partials")
    return merge_weighted_moments(stored_parts, ["decade"])


def weighted_summaries(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``rows`` (wt, x): n, weight W, weighted mean M and weighted squared deviations S."""
    means = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("wt").alias("W"),
                                    (F.sum(F.col("wt") * F.col("x")) / F.sum("wt")).alias("M"))
    return (rows.join(means, keys).groupBy(*keys, "n", "W", "M")
            .agg(F.sum(F.col("wt") * (F.col("x") - F.col("M")) ** 2).alias("S")))


def merge_weighted_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial (n, W, M, S) summaries: W = sum W_p, M = sum W_p M_p / W,
    S = sum S_p + sum W_p (M_p - M)^2, variance S / W."""
    tot = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("W").alias("weight"),
                                   (F.sum(F.col("W") * F.col("M")) / F.sum("W")).alias("w_mean"),
                                   F.count(F.lit(1)).alias("n_parts"))
    s = (parts.join(tot.select(*keys, "w_mean"), keys).groupBy(*keys)
         .agg((F.sum("S") + F.sum(F.col("W") * (F.col("M") - F.col("w_mean")) ** 2)).alias("_S")))
    return tot.join(s, keys).select(*keys, "n", "n_parts", "weight", "w_mean", (F.col("_S") / F.col("weight")).alias("w_var"))


def season_luck_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of as many hits or more, and as many or fewer, as each season had, if every at-bat followed the career average."""
    lines = season_lines(_batting(spark, data_dir)).filter("AB > 0 and H between 0 and AB").select("player_id", "year_id", "H", "AB")
    careers = lines.groupBy("player_id").agg(F.sum("H").alias("_h"), F.sum("AB").alias("_ab"))
    p_high, p_low = binomial_tails(F.col("H"), F.col("AB"), F.col("_h") / F.col("_ab"), (F.col("_ab") - F.col("_h")) / F.col("_ab"))
    return lines.join(careers, "player_id").select(
        "player_id", "year_id", "H", "AB", (F.col("_h") / F.col("_ab")).alias("career_avg"), p_high.alias("p_high"), p_low.alias("p_low"))
