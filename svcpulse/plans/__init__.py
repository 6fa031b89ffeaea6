"""Jobs over a folder of tables.

Each public function takes ``(spark, folder)`` (plus optional settings), reads
the tables it needs from ``folder``, and returns the result as a lazy
DataFrame.  Jobs with a landing step write their tables first (below the
shared folder, see :mod:`svcpulse.session`) and return what they wrote.
"""
