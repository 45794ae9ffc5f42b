"""Reports (marts). Each public report is a function ``(spark, base_dir, config)``
returning a DataFrame; the ``build_*`` functions take a ``Tables`` so that
reports built together share their inputs."""
