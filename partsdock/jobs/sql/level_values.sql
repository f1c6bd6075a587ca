-- A row per field of every price level.
UNPIVOT (SELECT *, level_pricing_method AS method FROM {{price_levels}})
ON COLUMNS('^level_.*') INTO NAME field_name VALUE bad_value
