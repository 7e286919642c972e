"""Models trained on receipts. Feature engineering, fitting and scoring run in Spark; only coefficients are collected."""
