"""Fixed names and settings shared by every job.

The values here define the model input schema and the monitoring rules, so
they must stay exactly as written.
"""

from __future__ import annotations

# Folder labels of the two recording sets: files already used for training,
# and newly delivered files waiting for a cycle.
HISTORY = "history"
PENDING = "pending"
MERGED = "merged"

# The nine fields of a recording file, by position; the header line is ignored.
RAW_FIELDS = (
    "object_id",
    "centroids_x",
    "centroids_y",
    "aspect_ratio",
    "area",
    "frames",
    "scores",
    "counted",
    "ground_truth",
)

# Numeric fields read as doubles; NaN is treated as missing.
DOUBLE_FIELDS = ("centroids_x", "centroids_y", "aspect_ratio", "area", "scores")

# The 12 model input features, in the registered order.
FEATURES = (
    "centroids_x",
    "centroids_y",
    "aspect_ratio",
    "area",
    "frames",
    "scores",
    "velocity",
    "mean_velocity_fps",
    "std_area",
    "adj_std_area",
    "dist_between_apps",
    "adjusted_frames",
)

# Spellings of the counted flag that mean "counted", after trimming and lower-casing.
COUNTED_TRUE = ("true", "1", "1.0")

# Ground-truth texts that mean "false detection"; anything else is a real object.
LABEL_FALSE = ("False Positive", "0", "0.0")

# Every ground-truth spelling the annotators are known to write (strict check).
LABEL_KNOWN = ("True Positive", "False Positive", "1", "0", "1.0", "0.0")

# A scale below this (10 x double machine epsilon) counts as a constant column,
# and the divisor becomes 1.
SCALE_EPS = 2.22e-15

# Cycle rules: minimum pending files, mean-error threshold in percent.
MIN_FILES = 15
ERROR_THRESHOLD = 10.0

# Seed of the class balancing draws and of the forest.
SEED = 42

# Forest settings of a newly trained model.
FOREST_TREES = 300
FOREST_DEPTH = 10
FOREST_FEATURES_PER_SPLIT = "3"
FOREST_MAX_BINS = 32

# Run names written to the metrics table.
RUN_MONITORING = "ModelMonitoring"
RUN_RETRAINING = "ModelRetraining"
RUN_BASELINE = "Registering Initial Production Model"

# Registry aliases.
ALIAS_PRODUCTION = "production"
ALIAS_CHALLENGER = "challenger"

# Default cut-off of a scheduled cycle.
DEFAULT_AS_OF = "2026-12-20 02:00:00"
