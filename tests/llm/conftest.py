from tests.conftest import data_dir, odd, sf001, sf0001, spark

__all__ = ["data_dir", "odd", "sf001", "sf0001", "spark"]
