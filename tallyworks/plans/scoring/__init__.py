"""Credit-score analysis: how scores and individual rules relate to approval, default and yield."""
