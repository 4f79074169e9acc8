"""``python -m farelens <job> <folder>``: see :mod:`farelens.cli`."""

from farelens.cli import main

main()
