"""Models trained on member activity. Unlike most operators, these eagerly trigger Spark jobs when called."""
