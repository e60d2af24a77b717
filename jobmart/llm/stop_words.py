"""Lowercase stop words for English, German, French and Spanish."""

_ENGLISH = """a all an and are as at be but by each for from had has have he how i if in is it not of on or she that
the their then there they this to was we were what when where which who why will with you"""
_GERMAN = """aber als auch auf aus bei das dem den der des die ein eine er es für hat ich im in ist mit nach nicht sich
sie sind und von war was wenn wie wir zu"""
_FRENCH = """à au avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas pour que qui si sur un
une"""
_SPANISH = "a al como con de del el en es la las lo los más no o para pero por que se si su un una y"

STOP_WORDS = frozenset(" ".join([_ENGLISH, _GERMAN, _FRENCH, _SPANISH]).split())
