-- One column per feature, from the "id", "feature_name" and "value" of "cells".
feature_columns AS (PIVOT cells ON feature_name IN ($scaled_features, $flag_features) USING first(value) GROUP BY id),
encoded_columns AS (
    SELECT id, $scaled_features, COLUMNS(* EXCLUDE (id, $scaled_features))::INT FROM feature_columns
)
