"""Baseball jobs on careers by age, award points, name and identity checks, and corrected biographies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform
from tessera.operators import graph, grouping, ordering
from tessera.plans.baseball import (COUNTING, distinct_batting, merge_weighted_moments, season_lines, weighted_summaries,
                                    with_rates)
from tessera.sources.tables import read_table, stored

# points for the highest tier reached: (more than or at least this, points)
SEASON_AVERAGE = [(400, 15), (350, 5), (300, 2.5)]
CAREER_AVERAGE = [(330, 24), (315, 16), (300, 8)]
SEASON_TIERS = {"H": [(200, 5)], "RBI": [(100, 3)], "R": [(100, 3)], "HR": [(50, 10), (40, 4), (30, 2)], "h2B": [(45, 2), (35, 1)]}
CAREER_TIERS = {"H": [(3500, 50), (3000, 40), (2500, 15), (2000, 4)], "HR": [(600, 30), (500, 20), (400, 10), (300, 3)]}


def trimmed(text: Column) -> Column:
    """Text without white space at either end; null where nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), F.lit(""))


def career_epochs(spark: SparkSession, data_dir: str, least_pa: int = 700) -> DataFrame:
    """OPS of each career's young (to 21), prime (22 to 29) and older seasons beside the whole career."""
    age = F.col("age")
    epochs = {"young": age <= 21, "prime": age.between(22, 29), "older": age >= 30}

    def ops(rows: Column) -> Column:
        def total(value: Column) -> Column:
            return F.sum(F.when(rows, value))
        on_base = total(F.col("H") + F.col("BB") + F.coalesce("HBP", F.lit(0)))
        bases = total(F.col("h1B") + 2 * F.col("h2B") + 3 * F.col("h3B") + 4 * F.col("HR"))
        return (F.try_divide(on_base, total(F.col("PA"))) + F.try_divide(bases, total(F.col("AB")))).cast("double")

    return distinct_batting(read_table(spark, data_dir, "batting")).groupBy("player_id").agg(
        F.min("year_id").alias("beg_year"), F.max("year_id").alias("end_year"),
        grouping.distinct_count("year_id").alias("n_seasons"),
        *[grouping.distinct_count(F.when(rows, F.col("year_id"))).alias(f"n_{name}") for name, rows in epochs.items()],
        ops(F.lit(True)).alias("OPS_all"),
        *[F.when(F.sum(F.when(rows, F.col("PA"))) >= least_pa, ops(rows)).alias(f"OPS_{name}") for name, rows in epochs.items()])


def _tier_points(tiers: list[tuple[int, float]], reached) -> Column:
    """Points of the first tier reached, else none."""
    return F.coalesce(*[F.when(reached(least), F.lit(float(points))) for least, points in tiers], F.lit(0.0))


def hall_of_fame_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered points of every batter's seasons and career that foretell an election to the Hall of Fame.

    Averages are compared in whole numbers, so one that equals a limit is never over it.
    """
    def average_over(permille: int) -> Column:
        return F.col("H") * 1000 > F.col("AB") * permille

    def counted(tiers: dict) -> Column:
        return sum((_tier_points(t, lambda least, c=c: F.col(c) >= least) for c, t in tiers.items()), F.lit(0.0))

    season = counted(SEASON_TIERS) + F.when(F.col("G") >= 100, _tier_points(SEASON_AVERAGE, average_over)).otherwise(0.0)
    careers = (season_lines(read_table(spark, data_dir, "batting")).withColumn("_points", season)
               .groupBy("player_id").agg(F.sum("_points").alias("season_points"), *[F.sum(c).alias(c) for c in ("H", "HR", "AB")]))
    return careers.select("player_id", "season_points",
                          (counted(CAREER_TIERS) + _tier_points(CAREER_AVERAGE, average_over)).alias("career_points")).withColumn(
        "points", F.col("season_points") + F.col("career_points"))


def hits_histogram_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of season hits in each five-year period: a histogram in steps of 20 and one readable line."""
    major = read_table(spark, data_dir, "batting").filter(F.col("lg_id").isin("AL", "NL"))
    lines = season_lines(major).filter((F.col("PA") >= 450) & (F.col("year_id") >= 1900))
    bins = lines.groupBy((F.floor((F.col("year_id") * 2 + 5) / 10) * 5).cast("int").alias("year_bin"),
                         (F.floor((F.col("H") + 10) / 20) * 20).cast("int").alias("H_bin")).agg(F.count(F.lit(1)).alias("n"))
    periods = bins.groupBy("year_bin").agg(F.sum("n").alias("n_seasons"), F.sort_array(F.collect_list(F.struct("H_bin", "n"))).alias("_bins"))
    return periods.select(
        "year_bin", "n_seasons",
        F.expr("transform(_bins, b -> struct(b.H_bin, b.n, b.n / n_seasons as share))").alias("histogram"),
        F.expr("""array_join(transform(filter(_bins, b -> b.H_bin >= 90), b ->
            lpad(b.H_bin, 3, ' ') || ': ' || lpad((200 * b.n + n_seasons) div (2 * n_seasons), 4, ' ')), '  ')""").alias("report"))


def weighted_moments_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and variance of season OPS per decade, weighted by plate appearances, from stored summaries of each team."""
    sums = distinct_batting(read_table(spark, data_dir, "batting")).groupBy("player_id", "year_id", "team_id").agg(
        *[F.sum(c).alias(c) for c in COUNTING])
    lines = with_rates(sums).filter((F.col("PA") > 0) & F.col("OPS").isNotNull()).select(
        (F.floor(F.col("year_id") / 10) * 10).cast("int").alias("decade"), F.coalesce("team_id", F.lit("")).alias("team_id"),
        F.col("PA").cast("double").alias("wt"), F.col("OPS").alias("x"))
    teams = stored(weighted_summaries(lines, ["decade", "team_id"]), spark, "ops_team_summaries")
    n = F.col("n")
    return merge_weighted_moments(teams, ["decade"]).select(
        "decade", n.alias("n_lines"), F.col("weight").cast("bigint").alias("weight"), F.col("w_mean").alias("mean"),
        (F.col("w_var") * F.try_divide(n, n - 1)).alias("variance"))


def season_team_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every season, whether the teams with games are those with batters, and the teams on one side only."""
    games = read_table(spark, data_dir, "games", "year_id", "home_team_id", "away_team_id").select(
        "year_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"), F.lit(True).alias("_plays"), F.lit(False).alias("_bats"))
    batters = read_table(spark, data_dir, "batting", "year_id", "team_id").select(
        "year_id", "team_id", F.lit(False).alias("_plays"), F.lit(True).alias("_bats"))
    teams = games.unionByName(batters).groupBy("year_id", "team_id").agg(F.max("_plays").alias("_plays"), F.max("_bats").alias("_bats"))
    return (teams.groupBy("year_id")
            .agg(F.sort_array(F.collect_list(F.when(~F.col("_bats"), F.col("team_id")))).alias("games_only"),
                 F.sort_array(F.collect_list(F.when(~F.col("_plays"), F.col("team_id")))).alias("batting_only"))
            .select("year_id", ((F.size("games_only") == 0) & (F.size("batting_only") == 0)).alias("is_equal"), "games_only", "batting_only"))


def sole_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose first name no other player has."""
    kept = ["player_id", "name_last", "beg_date", "end_date"]
    people = read_table(spark, data_dir, "people", "name_first", *kept).withColumn("name_first", trimmed(F.col("name_first")))
    names = people.filter(F.col("name_first").isNotNull()).groupBy("name_first").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*kept)).alias("_p"))
    return names.filter("_n = 1").select("_p.player_id", "name_first", "_p.name_last", "_p.beg_date", "_p.end_date")


def city_players_and_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every city the number of players born there beside its ballparks, also where one side is missing."""
    born = read_table(spark, data_dir, "people", "birth_city").groupBy(F.col("birth_city").alias("city")).agg(F.count(F.lit(1)).alias("_players"))
    parks = read_table(spark, data_dir, "parks", "city", "park_id", "n_games").groupBy(F.col("city").alias("_city")).agg(
        F.sort_array(F.collect_list("park_id")).alias("_parks"), F.sum("n_games").alias("n_games"))
    both = born.join(parks, F.col("city").eqNullSafe(F.col("_city")), "full")
    return both.select(
        F.coalesce("city", "_city").alias("city"), F.coalesce("_players", F.lit(0)).cast("bigint").alias("n_players"),
        F.coalesce("_parks", F.array().cast("array<string>")).alias("park_ids"), "n_games",
        F.when(F.col("_parks").isNull(), "players_only").when(F.col("_players").isNull(), "parks_only").otherwise("both").alias("membership"))


def people_shuffles(spark: SparkSession, data_dir: str, shuffles: int = 3) -> DataFrame:
    """Reproducible random orders of all players, each stored with all columns in its order."""
    people, orders = read_table(spark, data_dir, "people"), []
    for shuffle in range(1, shuffles + 1):
        numbered = ordering.number_rows(people, [uniform(F.col("player_id"), shuffle), F.col("player_id")], "pos")
        in_order = stored(numbered.repartitionByRange("pos").sortWithinPartitions("pos"), spark, f"people_shuffle_{shuffle}")
        orders.append(in_order.select(F.lit(shuffle).alias("shuffle"), F.col("pos").cast("bigint").alias("pos"), "player_id"))
    result = orders[0]
    for order in orders[1:]:
        result = result.unionByName(order)
    return result


def real_date(text: Column) -> Column:
    """The date that a text YYYY-MM-DD names, or null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def corrected_biographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace birth dates by those of the newest records of other registries and store the new snapshot.

    Corrections of players without a biography are stored beside it and change nothing.
    """
    people, born = read_table(spark, data_dir, "people"), ["birth_year", "birth_month", "birth_day"]
    records = read_table(spark, data_dir, "roster_records").withColumn("_date", real_date(F.col("birth_date")))
    usable = records.filter(F.col("player_id").isNotNull() & F.col("_date").isNotNull())
    newest = usable.groupBy("player_id").agg(F.max_by("_date", F.struct("recorded_on", "record_id")).alias("_date"))
    stored(usable.join(people, "player_id", "left_anti").drop("_date"), spark, "corrections_without_biography")
    new = {c: F.when(F.col("_date").isNull(), F.col(c)).otherwise(part("_date")) for c, part in zip(born, (F.year, F.month, F.day))}
    same = [F.col(c).eqNullSafe(value) for c, value in new.items()]
    joined = people.join(newest, "player_id", "left").withColumn("changed", ~(same[0] & same[1] & same[2]))
    snapshot = stored(joined.withColumns(new).select(*people.columns, "changed"), spark, "people_corrected")
    return snapshot.select("player_id", *born, "changed")


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records of all registries that share a player id, a registry number or a name with birth date.

    Each identifier links its records to the smallest of them, so one that many records share costs a link a record.
    """
    people = read_table(spark, data_dir, "people")
    batting = read_table(spark, data_dir, "batting", "player_id").filter("player_id is not null").distinct()
    roster = read_table(spark, data_dir, "roster_records")

    def named(date: Column) -> Column:
        first, last = (F.lower(trimmed(F.col(c))) for c in ("name_first", "name_last"))
        return F.when(first.isNotNull() & last.isNotNull() & date.isNotNull(), F.to_json(F.array(first, last, date.cast("string"))))

    def records(df: DataFrame, kind: str, key: str, registry: Column, name: Column) -> DataFrame:
        return df.select(F.lit(kind).alias("record_type"), F.col(key).cast("string").alias("record_key"),
                         F.array(F.struct(F.lit("player").alias("kind"), F.col("player_id").alias("value")),
                                 F.struct(F.lit("registry").alias("kind"), registry.alias("value")),
                                 F.struct(F.lit("name").alias("kind"), name.alias("value"))).alias("_ids"))

    nothing = F.lit(None).cast("string")
    date = real_date(F.format_string("%04d-%02d-%02d", "birth_year", "birth_month", "birth_day"))
    everyone = stored(records(people, "biography", "player_id", nothing, named(date))
                      .unionByName(records(batting, "batting", "player_id", nothing, nothing))
                      .unionByName(records(roster, "roster", "record_id", F.col("registry_id"), named(real_date(F.col("birth_date")))))
                      .withColumn("node", F.concat_ws(":", "record_type", "record_key")), spark, "identity_records")
    shared = everyone.select("node", F.inline("_ids")).filter("value is not null")
    smallest = shared.groupBy("kind", "value").agg(F.min("node").alias("b"))
    pairs = shared.join(smallest, ["kind", "value"]).select(F.col("node").alias("a"), "b")
    groups = graph.connected_components(everyone, pairs, "node")
    sizes = everyone.join(groups, "node").groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return everyone.join(groups, "node").join(sizes, "component").select(
        "record_type", "record_key", F.col("component").alias("group_id"), "group_size")
