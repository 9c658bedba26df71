"""Date ranges used by the predefined queries. The jobs themselves accept any period."""

from datetime import date

from bureaumill.operators.window import MonthWindow

# Year and month of the monthly run.
MONTHLY_RUN = (2024, 2)
# History that the tables should cover: (begin year, begin month, end year, end month).
HISTORY = (2021, 1, 2024, 9)
# Baseline year against which scores from later months are compared.
SCORE_BASELINE_YEAR = 2021
# Train/test split: models train on data before this date and are tested on data from it onward.
MODEL_TEST_FROM = date(2024, 1, 1)
# Reports of inactive customers are retained only if dated on or after this date.
RETENTION_CUTOFF = date(2023, 1, 1)

MONTHLY_WINDOW = MonthWindow.of(*MONTHLY_RUN)
HISTORY_WINDOW = MonthWindow.of(*HISTORY)
