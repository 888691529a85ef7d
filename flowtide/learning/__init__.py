"""Train boosted tree models on the usage table to predict application response time."""
