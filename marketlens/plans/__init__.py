"""Ready-made jobs. Each takes ``(spark, tables_dir)``, reads the landed tables of that
folder and returns one DataFrame; jobs that must write (exports, lake loads) do so under
the session's shared work folder (see ``marketlens.plans.common.work_dir``)."""
