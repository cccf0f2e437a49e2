-- uses: road_observations
SELECT * EXCLUDE (path), len(path)::INTEGER AS num_coordinates FROM road_observations
