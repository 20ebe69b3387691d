"""The named jobs. Each public function takes ``(spark, data_dir)``, reads the
input tables under ``data_dir`` and returns its result as a DataFrame; tables
it must write go to a run folder of its own (see ``tidewire.sources.store``).

Where a job's result can be stated in plain SQL, a ``<job>.sql`` file beside
its code states it over the input tables; the tests compare the two.
"""
