"""Native column expressions for keys, paths, geometry, projection and radiometry. None of them uses a Python UDF."""
