"""End-to-end jobs over the landed tables.  Functions named for a job take
``(spark, root)``, where ``root`` is the folder holding the tables, and return
a lazy DataFrame; jobs that must persist results write under a fresh run folder
of the session's checkpoint folder and return what they wrote, read back."""
