SELECT line_no,
       numbers[1] AS elevation,
       numbers[2] AS aspect,
       numbers[3] AS slope,
       numbers[4] AS horizontal_distance_to_hydrology,
       numbers[5] AS vertical_distance_to_hydrology,
       numbers[6] AS horizontal_distance_to_roadways,
       numbers[7] AS hillshade_9am,
       numbers[8] AS hillshade_noon,
       numbers[9] AS hillshade_3pm,
       numbers[10] AS horizontal_distance_to_fire_points,
       numbers[11] AS wilderness_area_0, numbers[12] AS wilderness_area_1,
       numbers[13] AS wilderness_area_2, numbers[14] AS wilderness_area_3,
       numbers[15] AS soil_type_0, numbers[16] AS soil_type_1,
       numbers[17] AS soil_type_2, numbers[18] AS soil_type_3,
       numbers[19] AS soil_type_4, numbers[20] AS soil_type_5,
       numbers[21] AS soil_type_6, numbers[22] AS soil_type_7,
       numbers[23] AS soil_type_8, numbers[24] AS soil_type_9,
       numbers[25] AS soil_type_10, numbers[26] AS soil_type_11,
       numbers[27] AS soil_type_12, numbers[28] AS soil_type_13,
       numbers[29] AS soil_type_14, numbers[30] AS soil_type_15,
       numbers[31] AS soil_type_16, numbers[32] AS soil_type_17,
       numbers[33] AS soil_type_18, numbers[34] AS soil_type_19,
       numbers[35] AS soil_type_20, numbers[36] AS soil_type_21,
       numbers[37] AS soil_type_22, numbers[38] AS soil_type_23,
       numbers[39] AS soil_type_24, numbers[40] AS soil_type_25,
       numbers[41] AS soil_type_26, numbers[42] AS soil_type_27,
       numbers[43] AS soil_type_28, numbers[44] AS soil_type_29,
       numbers[45] AS soil_type_30, numbers[46] AS soil_type_31,
       numbers[47] AS soil_type_32, numbers[48] AS soil_type_33,
       numbers[49] AS soil_type_34, numbers[50] AS soil_type_35,
       numbers[51] AS soil_type_36, numbers[52] AS soil_type_37,
       numbers[53] AS soil_type_38, numbers[54] AS soil_type_39,
       CAST(numbers[55] AS DOUBLE) AS cover_type
FROM cover_rows
