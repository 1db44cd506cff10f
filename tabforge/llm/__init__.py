"""Jobs that prepare a text corpus for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the corpus tables.  Nothing else in the library imports this
package.
"""
