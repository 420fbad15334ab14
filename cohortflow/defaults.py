"""Default study settings. Every function that uses one accepts it as a parameter."""

# Feature lookback window ending at the index date, and mortality prediction horizon, in days.
OBSERVATION_DAYS = 2000
PREDICTION_DAYS = 30

# Diagnosis, laboratory and medication code categories, and the number of codes reported for each.
CODE_CATEGORIES = ("DIAG", "LAB", "DRUG")
TOP_CODES = 5

# Sampling: random seed, test fraction, ensemble size and per-model sampling ratio.
SEED = 6505
TEST_FRACTION = 0.2
ENSEMBLE_SIZE = 5
BAGGING_RATIO = 0.4

# Logistic regression: feature count, learning rate, regularization strength and the probability
# threshold for alerts.
N_FEATURES = 5675
ETA = 0.01
MU = 0.0
ALERT_THRESHOLD = 0.5

# Models trained to convergence: default regularization strength and candidates for tuning.
CONVERGED_MU = 0.0001
CANDIDATE_MUS = (0.00001, 0.0001, 0.001, 0.01)

# Number of shards used to train one model in parallel.
SHARDS = 8
