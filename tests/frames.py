"""Load datasets as pandas DataFrames for brute-force implementations of queries that SQL cannot express."""

import numpy as np
import pandas as pd

from wakeline.schema import AMOUNTS
from wakeline.sources.datasets import dataset_path


def read_frame(data_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(dataset_path(data_dir, name))
    if "fuel_consumption" not in pdf:
        return pdf
    distance_nm = pdf.distance
    return pdf.assign(
        fuel_per_nm=pdf.fuel_consumption / distance_nm,
        co2_per_nm=pdf.co2_emissions / distance_nm,
    )


def read_valid_voyages(data_dir: str) -> pd.DataFrame:
    voyages = read_frame(data_dir, "voyages")
    amounts = voyages[list(AMOUNTS)]
    return (
        voyages[(np.isfinite(amounts) & (amounts > 0)).all(axis=1)]
        .set_index("src_seq")
        .sort_index()
    )
