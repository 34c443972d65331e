-- The panel when all of its rows set the scale.
-- uses: panel_features
SELECT *, true AS sets_scale FROM panel_features
