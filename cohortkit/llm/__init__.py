"""Operations for preparing language-model training data: scans, filters,
near-duplicate grouping, scoring, tokenising and archive handling."""
