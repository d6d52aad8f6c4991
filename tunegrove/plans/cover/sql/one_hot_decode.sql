SELECT plot_id, elevation, aspect, slope, horizontal_distance_to_hydrology,
       vertical_distance_to_hydrology, horizontal_distance_to_roadways,
       hillshade_9am, hillshade_noon, hillshade_3pm, horizontal_distance_to_fire_points,
       label AS cover_type, CAST(wilderness AS DOUBLE) AS wilderness, CAST(soil AS DOUBLE) AS soil
FROM cover_plots JOIN plots USING (plot_id)
