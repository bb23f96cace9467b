"""The warehouse models: staging views, four dimensions and the payment fact table."""
