"""Models trained on the trade ledger: segmentation, forecasting, estimation and scoring."""
