-- uses: labelled_trips, shape_paths
SELECT labelled_trips.*, route_path FROM labelled_trips LEFT JOIN shape_paths USING (agency, shape_id)
