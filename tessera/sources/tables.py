"""Declared schemas of the analysis tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps a job's
types stable when a file is missing a column or a column is entirely NULL,
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sensor_readings": (
        "station_id bigint, date_time timestamp_ntz, deg_C double, relative_humidity double, "
        "absolute_humidity double, sensor_1 double, sensor_2 double, sensor_3 double, sensor_4 double, "
        "sensor_5 double, target_carbon_monoxide double, target_benzene double, "
        "target_nitrogen_oxides double, loaded_at timestamp_ntz"
    ),
    "batted_balls": (
        "bip_id bigint, game_date date, home_team string, away_team string, batter_team string, "
        "batter_name string, pitcher_name string, batter_id bigint, pitcher_id bigint, "
        "is_batter_lefty bigint, is_pitcher_lefty bigint, bb_type string, bearing string, "
        "pitch_name string, park bigint, inning bigint, outs_when_up bigint, balls bigint, "
        "strikes bigint, plate_x double, plate_z double, pitch_mph double, launch_speed double, "
        "launch_angle double, is_home_run bigint"
    ),
    "parks": (
        "park bigint, NAME string, Cover string, LF_Dim double, CF_Dim double, RF_Dim double, "
        "LF_W double, CF_W double, RF_W double"
    ),
    "tracks": (
        "id bigint, name string, popularity bigint, duration_ms bigint, explicit bigint, artists string, "
        "id_artists string, release_year bigint, release_month bigint, release_day bigint, "
        "danceability double, energy double, key bigint, loudness double, mode bigint, "
        "speechiness double, acousticness double, instrumentalness double, liveness double, "
        "valence double, tempo double, time_signature bigint"
    ),
    "artists": "id string, name string, genres string, followers double, popularity double",
    "roll_calls": (
        "rcid bigint, session bigint, importantvote bigint, date date, unres string, amend bigint, "
        "para bigint, short string, descr string"
    ),
    "votes": "rcid bigint, country string, country_code string, vote string",
    "issues": "rcid bigint, short_name string, issue string",
    "titles": (
        "show_id string, type string, title string, director string, cast string, country string, "
        "date_added string, release_year bigint, rating string, duration string, listed_in string, "
        "description string"
    ),
    "passengers": (
        "PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, Age double, "
        "SibSp bigint, Parch bigint, Ticket string, Fare double, Cabin string, Embarked string"
    ),
    "listings": (
        "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, "
        "neighbourhood string, latitude double, longitude double, room_type string, price double, "
        "minimum_nights bigint, number_of_reviews bigint, last_review date, reviews_per_month double, "
        "calculated_host_listings_count bigint, availability_365 bigint"
    ),
    "animal_outcomes": (
        "id bigint, age_upon_outcome string, animal_type string, breed string, color string, sex string, "
        "spay_neuter string, name string, date_of_birth date, datetime timestamp_ntz, outcome_type string"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` under folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def table_bundle(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """A named set of related tables, each a lazy scan."""
    return {name: read_table(spark, root, name) for name in names}
