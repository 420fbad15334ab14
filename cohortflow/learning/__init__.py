"""Training and selection of logistic regression models without an intercept.

A *sample* has a 0/1 ``label`` and sparse ``features``. A *model table* has one row per model:
``model_id``, learning rate ``eta``, regularization strength ``mu``, ``n_seen`` and dense
``weights``.
"""

from pyspark import cloudpickle

from cohortflow.learning import tasks

# Pickle task code by value so that executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(tasks)
