"""Default parameters of the trend workload (all overridable per call)."""

WINDOW_S = 300            # live window length in seconds (tumbling, epoch aligned)
TTL_S = 3600              # a counter expires this long after its last write
MIN_TOTAL = 1000          # minimum historical comments for a key to be scored
THRESHOLD = 2.0           # ratio at or above which a key is TRENDING (inclusive)
SPLIT_RATIO = 0.75        # share of the export, by file position, used as history
HOURS_EPSILON = 0.0001    # always added to the covered hours before dividing
BODY_CHARS = 500          # comment body is cut to this many code points when published
PARTITION_KEY_CHARS = 256 # routing key length limit
TOP_KEYS = 20             # keys shown after building the baseline
TOP_RATIOS = 15           # keys in the top-ratio report
LEVEL_YELLOW = 5          # trending counts from here are yellow
LEVEL_RED = 10            # trending counts from here are red

TRENDING = "TRENDING"
NORMAL = "NORMAL"
UNKNOWN = "unknown"
DELETED = "[deleted]"
DEFAULT_PARTITION_KEY = "default"
