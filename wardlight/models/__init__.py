"""Training, validation, persistence and explanation of readmission models.

Models train on a feature table: ``encounter_id``, ``label``, and any string and numeric columns.
``feature_sets`` builds these tables, ``design`` encodes them as feature vectors, ``learners`` fits
MLlib models on the vectors, and ``risk_model`` bundles a design with its fitted models.
"""
