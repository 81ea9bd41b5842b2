SELECT feature, (row_number() OVER (ORDER BY round(corr_dpd, 9) DESC NULLS LAST, feature))::INT AS corr_rank,
    corr_dpd, corr_fpd
FROM {{feature_correlations}}
QUALIFY corr_rank <= 15
