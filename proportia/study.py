"""Constants for the face-proportion study: columns, landmarks, labels and model settings."""

from fractions import Fraction

# The target ratio, corresponding to a score of 100.
GOLDEN_RATIO = 1.618

# Zero-based face-mesh landmark indices for the endpoints of each measured distance.
LANDMARK_PAIRS = {
    "face_height": (10, 152),
    "face_width": (234, 454),
    "pupils": (468, 473),
    "first_eye": (33, 133),
    "second_eye": (263, 362),
    "nose_width": (102, 292),
    "mouth_width": (61, 291),
}

# Supported image extensions, matched in all lowercase or all uppercase.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tiff", "webp")

# Status values for a photo measurement.
STATUS_SUCCESS = "Success"
STATUS_NO_FACE = "No Face Detected"
STATUS_CORRUPT = "Corrupt File"

# Placeholder for an unmatched person or a missing survey answer.
UNKNOWN = "Unknown"

KEY_COLUMN = "row_id"
SCORE_COLUMN = "golden_score"
RATIO_COLUMNS = ("face_ratio", "mouth_nose_ratio", "eye_ratio")
SIZE_COLUMNS = ("face_height", "face_width", "nose_width", "mouth_width")
NUMERIC_COLUMNS = (SCORE_COLUMN, *RATIO_COLUMNS, *SIZE_COLUMNS)
GROUP_COLUMNS = ("race", "gender")
TEXT_COLUMNS = ("filename", "name", "email", *GROUP_COLUMNS, "status")

# Columns required to assign a photo to a score category.
REQUIRED_COLUMNS = ("face_width", "face_height", SCORE_COLUMN)

# Ratios as (numerator, denominator): the two used to compute the score, and the three
# scale-invariant ratios that normalize for image size.
SCORED_RATIOS = {
    "face_ratio": ("face_height", "face_width"),
    "mouth_nose_ratio": ("mouth_width", "nose_width"),
}
SIZE_FREE_RATIOS = {
    "face_ratio": ("face_height", "face_width"),
    "nose_to_face_ratio": ("nose_width", "face_width"),
    "mouth_to_face_ratio": ("mouth_width", "face_width"),
}

# Clustering features mapped to their z-score column names in the centroid table.
CLUSTER_AXES = {
    "face_ratio": "face_z",
    "eye_ratio": "eye_z",
    "mouth_nose_ratio": "mouth_nose_z",
}

FEATURE_SETS = {"Size": SIZE_COLUMNS, "Ratios": (*RATIO_COLUMNS, SCORE_COLUMN)}

# Score categories in ascending score order. A higher score is closer to the golden ratio.
CATEGORIES = ("Very Far", "Far", "Moderate", "Close", "Very Close")

# Dashboard bin labels in ascending score order, keyed by bin count. Their order is the reverse
# of CATEGORIES, and stored classifiers use them as class labels.
DASHBOARD_LABELS = {
    3: ("Close", "Moderate", "Far"),
    4: ("Very Close", "Close", "Moderate", "Far"),
    5: ("Very Close", "Close", "Moderate", "Far", "Very Far"),
}

SPLIT_SEED = 42
CLUSTER_SEED = 123
TEST_SHARE = Fraction(1, 4)
LOGISTIC_TEST_SHARE = Fraction(1, 5)
RIDGE_FOLDS = 5
NEIGHBOUR_FOLDS = 4
HISTOGRAM_BINS = 12
