"""Reference passenger features and train/validation split computed in DuckDB, with a reference logistic model."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd

from ballast.passengers import FEATURES
from ballast.queries.sql import load_sql
from tests.support import (
    ReferenceLogisticRegression,
    compute_f1,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)

FEATURE_COLUMNS = list(FEATURES)


@dataclass
class ReferenceSplit:
    train: pd.DataFrame
    valid: pd.DataFrame

    @classmethod
    def of(cls, data_dir: str) -> ReferenceSplit:
        split_pdf = run_sql(data_dir, load_sql("split_passengers"))[1].to_pandas()
        return cls(
            split_pdf[split_pdf.side == "train"], split_pdf[split_pdf.side == "valid"]
        )

    def best_model(self) -> ReferenceLogisticRegression:
        return ReferenceLogisticRegression(
            self.train[FEATURE_COLUMNS], self.train.survived.to_numpy()
        )

    def best_metrics(self) -> tuple[float, float]:
        probabilities = self.best_model().probability(self.valid[FEATURE_COLUMNS])
        return pairwise_auc(self.valid.survived, probabilities), compute_f1(
            self.valid.survived, probabilities
        )


def prepare_test_rows(data_dir: str) -> list[tuple]:
    """Return the ID and features of each passenger in the test set."""
    sql = f"SELECT * EXCLUDE (dataset, survived) FROM ({load_sql('preprocess_job')}) WHERE dataset = 'test'"
    return collect_sorted_rows(run_sql(data_dir, sql)[1])
