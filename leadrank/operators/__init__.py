"""Functions from DataFrames to DataFrames. None of them reads the clock or an input path.

Most are lazy. One that has to read its input several times, as every ranking does, first
checkpoints it and so runs a job when it is called.
"""
