"""Linking tracks to a catalog of recordings by the text of their title and artist."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arithmetic import ratio
from millrace.functions.music import first_artist, match_key
from millrace.functions.names import ROW_ID, named, quote_identifiers
from millrace.functions.selection import linking, most_similar
from millrace.functions.signatures import Signer, aligned_chunks, minhash_bands
from millrace.functions.text import normalise_text, sort_words
from millrace.operators.columns import (
    null_non_finite,
    rename_by_map,
    require_columns,
    require_columns_not_null,
)
from millrace.operators.components import connected_components
from millrace.operators.joins import join_materialized_lookup
from millrace.operators.series import Series
from millrace.operators.similarity_join import SignatureIndex, find_similar_pairs
from millrace.session import run_concurrently
from millrace.settings import Settings
from millrace.storage.scratch import materialize, materialize_step

# Audio measures on a scale of 0 to 1, all nine measures, and everything that a match brings along.
UNIT_INTERVAL_FEATURES = (
    "valence",
    "energy",
    "danceability",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
)
AUDIO_FEATURES = (*UNIT_INTERVAL_FEATURES, "loudness", "tempo")
AUDIO_COLUMNS = (
    *AUDIO_FEATURES,
    "pitch_key",
    "scale_mode",
    "time_signature",
    "duration_ms",
    "explicit",
)
MATCH_COLUMNS = ("audio_match_type", "audio_match_score")
MATCH_TYPES = ("exact", "fuzzy_artist", "fuzzy", "no_match")
_UNMATCHED_DEFAULTS = {"audio_match_type": "no_match", "audio_match_score": 0}

# The headers under which catalogs publish these columns.
CATALOG_ALIASES = {
    "track_name": ("name", "song_name", "title"),
    "artists": ("track_artist", "artist_name", "artist"),
    "pitch_key": ("key",),
    "scale_mode": ("mode",),
}

TRACK_COLUMNS = ["title", "artist_main"]
JOIN_KEYS = ["title_key", "artist_key"]

# What must be equal and what must be similar to link two catalog entries.
_LINK_RULES = (("artist_key", "title_key"), ("title_key", "artist_key"))


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """The matching index: per normalised title and first artist, its first catalog line and its number of copies."""
    catalog = rename_by_map(catalog, CATALOG_ALIASES)
    require_columns(catalog, ["track_name", "artists", ROW_ID], "The audio catalog")
    keys = [
        normalise_text(named("track_name")).alias("title_key"),
        first_artist(named("artists")).alias("artist_key"),
    ]
    entries = (
        require_columns_not_null(catalog, ["track_name", "artists"])
        .groupBy(*keys)
        .agg(F.min(ROW_ID).alias("catalog_line_no"), F.count("*").alias("copies"))
    )
    return entries.select(
        "catalog_line_no",
        *JOIN_KEYS,
        match_key(*map(named, JOIN_KEYS)).alias("match_key"),
        "copies",
    )


def with_track_keys(tracks: DataFrame) -> DataFrame:
    """Add the normalised `title_key` and `artist_key` of `title` and `artist_main`."""
    return tracks.withColumns(
        {
            key: normalise_text(named(name))
            for key, name in zip(JOIN_KEYS, TRACK_COLUMNS)
        }
    )


class FuzzyIndex(NamedTuple):
    """The signatures of a catalog's entries for the two fuzzy rules."""

    artists: SignatureIndex
    keys: SignatureIndex

    @classmethod
    def of(
        cls,
        index: DataFrame,
        threshold: float,
        signer: Signer = aligned_chunks,
        titles: DataFrame | None = None,
    ) -> FuzzyIndex:
        """`signer` is for the whole keys. If only certain `titles` will be searched, only their artists are signed."""
        namesakes = (
            index if titles is None else index.join(titles, "title_key", "left_semi")
        )
        artists = _select_match_text(
            namesakes, "artist_key", "catalog_line_no", "title_key"
        )
        keys = _select_match_text(index, "match_key", "catalog_line_no")
        return cls(
            SignatureIndex.of(artists, threshold, ["title_key"], form=sort_words),
            SignatureIndex.of(keys, threshold, signer=signer, form=sort_words),
        )


def match_tracks(
    tracks: DataFrame,
    index: DataFrame,
    threshold: float = Settings.match_threshold,
    approximate: bool = False,
    signed: FuzzyIndex | None = None,
) -> DataFrame:
    """Add the match type, score and `catalog_line_no` to distinct tracks. `index` is a stored `prepare_catalog`.

    The first rule that applies decides: the same title and artist ('exact'), the same title and the most similar
    artist ('fuzzy_artist'), the most similar title and artist together ('fuzzy'), or else 'no_match'. Ties go to
    the earliest catalog line. Each rule sees only the tracks that the rules before it have left.

    With `approximate`, the last rule finds its candidates by MinHash. A caller that matches again and again passes
    the catalog's stored signatures as `signed`.
    """
    exact = with_track_keys(tracks).join(
        index.selectExpr(*JOIN_KEYS, "catalog_line_no AS exact_line_no"),
        JOIN_KEYS,
        "left",
    )
    exact = materialize(exact, "tracks")
    inexact = (
        require_columns_not_null(exact.filter("exact_line_no IS NULL"), JOIN_KEYS)
        .select(*JOIN_KEYS)
        .distinct()
    )
    signed = signed or FuzzyIndex.of(
        index, threshold, minhash_bands if approximate else aligned_chunks, inexact
    )

    def best(
        entries: SignatureIndex, texts: DataFrame, rule: str, key: Column
    ) -> DataFrame:
        winner = f"min(struct(-score AS shortfall, `right`.catalog_line_no, '{rule}' AS rule)) AS best"
        return (
            entries.pairs(texts, most_similar)
            .groupBy(key.alias("_sought"))
            .agg(F.expr(winner))
        )

    def match_artists() -> DataFrame:
        artists = _select_match_text(inexact, "artist_key", "title_key")
        key = match_key(F.col("left.title_key"), F.col("left.text"))
        return materialize(
            best(signed.artists, artists, "fuzzy_artist", key), "by_artist"
        )

    by_artist, whole_keys = run_concurrently(
        tracks.sparkSession, match_artists, partial(signed.keys.stored, signed=False)
    )
    sought = match_key(*map(named, JOIN_KEYS)).alias("_sought")
    remaining = inexact.select(sought).join(by_artist, "_sought", "left_anti")
    by_key = best(
        whole_keys,
        _select_match_text(remaining, "_sought"),
        "fuzzy",
        F.col("left.text"),
    )
    return (
        exact.select("*", sought)
        .join(by_artist.union(by_key), "_sought", "left")
        .selectExpr(
            *quote_identifiers(tracks.columns),
            "IF(exact_line_no IS NOT NULL, 'exact', coalesce(best.rule, 'no_match')) AS audio_match_type",
            "IF(exact_line_no IS NOT NULL, 100D, coalesce(-best.shortfall, 0D)) AS audio_match_score",
            "coalesce(exact_line_no, best.catalog_line_no) AS catalog_line_no",
        )
    )


def match_audio(
    tracks: DataFrame, catalog: DataFrame, threshold: float = Settings.match_threshold
) -> DataFrame:
    """Those of the distinct tracks that have a match, with its type, score and the audio columns of its catalog row."""
    matches = match_tracks(
        tracks, materialize(prepare_catalog(catalog), "index"), threshold
    )
    catalog = rename_by_map(catalog, CATALOG_ALIASES)
    available = [name for name in AUDIO_COLUMNS if name in catalog.columns]
    audio = null_non_finite(
        catalog.selectExpr(f"{ROW_ID} AS catalog_line_no", *available)
    )
    return matches.join(audio, "catalog_line_no").drop("catalog_line_no")


def enrich_with_audio_features(
    charts: DataFrame, catalog: DataFrame, threshold: float = Settings.match_threshold
) -> DataFrame:
    """Every chart row with the match and audio columns of its track. A track is matched once, however often listed."""
    columns = charts.columns
    if "artist_main" not in columns and "artist" in columns:
        charts = charts.withColumn("artist_main", named("artist"))
    require_columns(charts, TRACK_COLUMNS, "The chart")
    match = partial(
        match_audio, charts.select(*TRACK_COLUMNS).distinct(), catalog, threshold
    )
    matches = materialize_step(charts.sparkSession, match, "matches")
    added = [name for name in matches.columns if name not in TRACK_COLUMNS]
    enriched = join_materialized_lookup(
        charts.drop(*added), matches, TRACK_COLUMNS
    ).fillna(_UNMATCHED_DEFAULTS)
    return enriched.selectExpr(*quote_identifiers(dict.fromkeys([*columns, *added])))


def summarize_matches(
    enriched: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """How many rows were matched and by which rule, overall or per value of the `by` columns.

    `weight` names a column that says how many rows each row stands for.
    """
    kind = named("audio_match_type")
    rows = named(weight) if weight else F.lit(1)
    is_fuzzy = kind.isin("fuzzy_artist", "fuzzy")

    def rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, rows)))

    fuzzy_scores = F.sum(F.when(is_fuzzy, rows * named("audio_match_score")))
    return enriched.groupBy(*by).agg(
        F.zeroifnull(F.sum(rows)).alias("entries"),
        *[rows_where(kind == name).alias(f"{name}_rows") for name in MATCH_TYPES],
        ratio(rows_where(kind != "no_match"), F.sum(rows), per=100).alias(
            "matched_pct"
        ),
        ratio(fuzzy_scores, rows_where(is_fuzzy)).alias("mean_fuzzy_score"),
    )


def find_fuzzy_candidates(
    tracks: DataFrame, index: DataFrame, threshold: float = Settings.match_threshold
) -> DataFrame:
    """Every index entry similar to a track key that has no exact match, numbered per key from the best down."""
    inexact = (
        with_track_keys(tracks)
        .select(*JOIN_KEYS)
        .distinct()
        .join(index, JOIN_KEYS, "left_anti")
    )
    sought = _select_match_text(_with_match_key(inexact), "match_key")
    offered = _select_match_text(index, "match_key", "catalog_line_no")
    found = find_similar_pairs(sought, offered, threshold, form=sort_words).selectExpr(
        "`left`.text AS match_key",
        "`right`.catalog_line_no",
        "`right`.text AS catalog_key",
        "score",
    )
    found = materialize(found, "candidates").withColumn("shortfall", -named("score"))
    best_first = Series.measure(found, ["match_key"], ["shortfall", "catalog_line_no"])
    numbered = best_first.running_total(found, F.lit(1), "candidate_no")
    return numbered.withColumn("candidate_no", named("candidate_no").cast("int")).drop(
        "shortfall"
    )


def find_duplicate_clusters(
    index: DataFrame, threshold: float = Settings.match_threshold
) -> DataFrame:
    """Each entry of a stored index with the first line and the size of its cluster.

    Entries are linked if they share the artist and have similar titles, or share the title and have similar
    artists. Entries whose words are merely reordered are linked to the first of them, and only that one enters the
    similarity join.
    """
    spelling = ["rule", "scope", "text"]
    texts = _explode_match_rules(
        index.filter("title_key != '' AND artist_key != ''"),
        _LINK_RULES,
        ["catalog_line_no"],
    )
    firsts = texts.groupBy(*spelling).agg(
        F.expr("min(catalog_line_no) AS first_line_no"), F.expr("count(*) AS copies")
    )
    firsts = materialize(firsts, "spellings")
    # Stored, these few rows are known to be few, so the texts are not shuffled again to meet them.
    shared = materialize(firsts.filter("copies > 1"), "shared")
    reordered = texts.join(shared, spelling).select("catalog_line_no", "first_line_no")
    rivals = firsts.join(
        firsts.groupBy("rule", "scope").count().filter("count > 1"),
        ["rule", "scope"],
        "left_semi",
    )
    similar = find_similar_pairs(
        rivals.drop("copies"),
        None,
        threshold,
        blocks=["rule", "scope"],
        selection=linking,
    )
    clusters = connected_components(
        reordered.union(similar.select("left.first_line_no", "right.first_line_no"))
    )
    return index.join(
        clusters.withColumnRenamed("node", "catalog_line_no"), "catalog_line_no", "left"
    ).selectExpr(
        "catalog_line_no",
        "match_key",
        "coalesce(component, catalog_line_no) AS cluster_line_no",
        "coalesce(size, 1L) AS cluster_size",
    )


def _with_match_key(keyed: DataFrame) -> DataFrame:
    return keyed.withColumn("match_key", match_key(*map(named, JOIN_KEYS)))


def _select_match_text(keyed: DataFrame, compared: str, *kept: str) -> DataFrame:
    return keyed.select(*kept, named(compared).alias("text"))


def _explode_match_rules(
    keyed: DataFrame, rules: Sequence[tuple[str, str]], kept: Sequence[str]
) -> DataFrame:
    """For each row and `rule`, numbered from 1: the `scope` that must be equal and the `text` that must be similar."""
    cases = ", ".join(
        f"{rule}, {scope}, {text}" for rule, (scope, text) in enumerate(rules, start=1)
    )
    stacked = keyed.selectExpr(
        *kept, f"stack({len(rules)}, {cases}) AS (rule, scope, text)"
    )
    return stacked.withColumn("text", sort_words(named("text")))
