"""Grid sizes and codes shared by all rasters."""

TILE_SIZE = 16
"""Width and height of a stored tile, in pixels."""

TILE_CELLS = TILE_SIZE * TILE_SIZE

GRANULE_BLOCK_SIZE = 512
"""Width and height of a block in a published granule, in pixels."""

MAP_TILE_SIZE = 256
"""Width and height of a web map tile, in pixels."""

OVERVIEW_FACTORS = (2, 4, 8, 16, 32)

PIXELS_PER_DEGREE = 4096
"""Resolution of the shared longitude/latitude grid, whose upper-left corner is 180 W, 90 N."""

WGS84_EPSG = 4326
WEB_MERCATOR_EPSG = 3857
NO_DATA = -9999.0

MASK_BAND = "MASK"
FILL, CLEAR, CLOUD, SHADOW, SNOW, WATER = range(6)
CLASS_NAMES = ("fill", "clear", "cloud", "shadow", "snow", "water")
