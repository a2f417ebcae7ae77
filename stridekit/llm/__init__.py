"""Operations for preparing language-model training data at scale: duplicates, repeated
passages, contamination, licences, languages, toxicity, personal data and tokens."""
