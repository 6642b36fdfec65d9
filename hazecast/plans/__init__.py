"""Forecast stages as lazy query plans over typed readings. The jobs handle I/O."""
