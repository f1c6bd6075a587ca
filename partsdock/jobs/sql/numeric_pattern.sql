-- Text that counts as a number.
'[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN]'
|| '|([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?)'
