WITH resolved AS (
    SELECT run_id,
        coalesce(data_path, 'data/raw/spam.csv') AS data_path,
        coalesce(output_dir, 'artifacts/latest') AS output_dir,
        coalesce(random_state, 42) AS random_state,
        coalesce(test_size, 0.2) AS test_size,
        coalesce(preprocessing_mode, 'none') AS preprocessing_mode,
        coalesce(use_placeholders, true) AS use_placeholders,
        coalesce(vectorizer_mode, 'tfidf_word_char') AS vectorizer_mode,
        coalesce(svd_components, 300) AS svd_components,
        coalesce(model_name, 'logistic_regression') AS model_name,
        coalesce(threshold, 0.5) AS threshold,
        coalesce(min_precision_for_recommendation, 0.95) AS min_precision_for_recommendation,
        model_params
    FROM run_configs
)
SELECT *, list_filter([
    if(test_size > 0 AND test_size < 1, NULL, 'test_size'),
    if(preprocessing_mode IN ('none', 'lemmatize', 'stem', 'lemma_then_stem'), NULL, 'preprocessing_mode'),
    if(vectorizer_mode IN ('tfidf_word_char', 'count_word_char', 'tfidf_plus_count'), NULL, 'vectorizer_mode'),
    if(svd_components >= 1, NULL, 'svd_components'),
    if(model_name IN ('logistic_regression', 'boosted_trees'), NULL, 'model_name')
], lambda name: name IS NOT NULL) AS invalid_settings
FROM resolved
