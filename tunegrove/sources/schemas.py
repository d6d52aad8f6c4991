"""Names and schemas of the input files and tables."""

# Land-cover columns in file order: numeric features, one-hot indicator groups, then the label.
MEASURES = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
INDICATOR_GROUPS = {
    "wilderness": tuple(f"wilderness_area_{code}" for code in range(4)),
    "soil": tuple(f"soil_type_{code}" for code in range(40)),
}
COVER_TYPE = "cover_type"
COVER_CLASSES = range(1, 8)

INDICATORS = tuple(name for group in INDICATOR_GROUPS.values() for name in group)
WIDE_FEATURES = (*MEASURES, *INDICATORS)
DECODED_FEATURES = (*MEASURES, *INDICATOR_GROUPS)
COVER_COLUMNS = (*WIDE_FEATURES, COVER_TYPE)

# Maps each raw-line table to its headerless source text file.
TEXT_FILES = {
    "play_lines": "user_artist_data.txt",
    "artist_lines": "artist_data.txt",
    "alias_lines": "artist_alias.txt",
    "cover_lines": "covtype.data",
}

LINES_SCHEMA = "line_no bigint, line string"

TABLE_SCHEMAS = {
    **dict.fromkeys(TEXT_FILES, LINES_SCHEMA),
    "plays": (
        "play_id bigint, user_id bigint, artist_id bigint, play_count int, played_at timestamp"
    ),
    "user_factors": "user_id bigint, features array<float>",
    "artist_factors": "artist_id bigint, features array<float>",
    "scored_pairs": "user_id bigint, artist_id bigint, is_positive boolean, score double",
    "cover_plots": ", ".join(
        ["plot_id bigint", *(f"{name} int" for name in COVER_COLUMNS)]
    ),
    "cover_checks": "plot_id bigint, model_id bigint, label int, prediction int",
}
